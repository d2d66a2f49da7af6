-- The depositor report under its display labels.
SELECT *
FROM {{depositor_report}} AS report(
    "ID Usuário", "ID Afiliado", "Data de Cadastro", "E-mail", "Qtd de Depósitos", "Total Depositado",
    "Qtd de Saques", "Total Sacado", "PNL"
)
