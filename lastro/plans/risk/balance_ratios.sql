-- Each transaction of a known account once, with its liquidity ratio.
SELECT cod_transacao, num_conta, cod_agencia, instant AS data_transacao, amount AS valor_transacao, saldo_disponivel,
       abs(amount) / if(saldo_disponivel = 0, 1e-6, saldo_disponivel) AS valor_vs_saldo
FROM booked_once JOIN account_rows USING (num_conta)
