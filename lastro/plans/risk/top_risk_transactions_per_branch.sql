SELECT cod_agencia,
       row_number() OVER (PARTITION BY cod_agencia ORDER BY valor_vs_saldo DESC, cod_transacao) AS risk_rank,
       cod_transacao, num_conta, valor_transacao, saldo_disponivel, valor_vs_saldo
FROM balance_ratios SEMI JOIN agencias USING (cod_agencia)
WHERE valor_vs_saldo IS NOT NULL
QUALIFY risk_rank <= 10
