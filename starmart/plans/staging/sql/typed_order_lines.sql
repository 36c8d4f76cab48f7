-- The order lines that have readable order and product ids, with their net amount.
SELECT * EXCLUDE (valor_bruto, valor_desconto) FROM priced_lines
