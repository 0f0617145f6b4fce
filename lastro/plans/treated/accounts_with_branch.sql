SELECT num_conta, cod_cliente, cod_agencia, tipo_conta, saldo_disponivel, a.data_abertura AS account_opened,
       nome, cidade, coalesce(state, uf) AS uf, tipo_agencia, b.data_abertura AS branch_opened
FROM account_rows AS a
LEFT JOIN agencias AS b USING (cod_agencia)
LEFT JOIN state_names ON code = uf
