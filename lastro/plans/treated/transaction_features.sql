SELECT cod_transacao, num_conta, instant AS data_transacao, nome_transacao, clipped AS valor_transacao,
       conta_destino, descricao, registered AS data_registro, mes_ano,
       CASE WHEN num_conta IS NOT NULL THEN avg(amount) OVER account END AS valor_medio_conta,
       abs(amount) / if(saldo_disponivel = 0, 1e-6, saldo_disponivel) AS valor_vs_saldo,
       CASE WHEN num_conta IS NOT NULL THEN count(*) OVER account END AS freq_transacoes,
       coalesce(fsum(clipped) OVER (PARTITION BY mes_ano), 0) AS valor_transacao_evolucao
FROM booked_rows
LEFT JOIN account_rows USING (num_conta)
WINDOW account AS (PARTITION BY num_conta)
