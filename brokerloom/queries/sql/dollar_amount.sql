-- A number that may have dollar signs and commas.
{{number: replace(replace(%1, '$', ''), ',', '')}}
