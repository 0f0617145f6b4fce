SELECT * REPLACE (
    CASE tipo_conta WHEN 'PF' THEN 'Pessoa Física' WHEN 'PJ' THEN 'Pessoa Jurídica' ELSE tipo_conta END AS tipo_conta)
FROM account_rows
