SELECT num_conta, cod_agencia, saldo_disponivel,
       count(*) AS transaction_count,
       count(*) FILTER (valor_vs_saldo >= 1) AS risky_count,
       risky_count / transaction_count AS risky_share,
       max(valor_vs_saldo) AS max_ratio,
       max(data_transacao) FILTER (valor_vs_saldo >= 1) AS last_risky_at
FROM balance_ratios
GROUP BY 1, 2, 3
HAVING risky_count > 0
