SELECT b.* REPLACE (coalesce(state, uf) AS uf), saldo_medio, num_contas, volume_transacoes
FROM agencias AS b
LEFT JOIN state_names ON code = uf
LEFT JOIN (SELECT cod_agencia, avg(saldo_disponivel) AS saldo_medio, count(*) AS num_contas
           FROM account_rows GROUP BY ALL) USING (cod_agencia)
LEFT JOIN (SELECT cod_agencia, coalesce(fsum(amount), 0) AS volume_transacoes
           FROM booked_rows JOIN contas USING (num_conta) GROUP BY ALL) USING (cod_agencia)
