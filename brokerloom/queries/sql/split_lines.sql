-- Every export line with its fields and its file's header.
SELECT *, {{csv_fields: line_text}} AS fields FROM export_lines LEFT JOIN {{export_headers}} USING (export_id)
