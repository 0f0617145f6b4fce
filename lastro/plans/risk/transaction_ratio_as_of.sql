SELECT * EXCLUDE (amount), abs(amount) / if(saldo_disponivel = 0, 1e-6, saldo_disponivel) AS valor_vs_saldo
FROM (
    SELECT cod_transacao, t.num_conta, instant AS data_transacao, cod_alteracao, amount,
           CASE WHEN cod_alteracao IS NULL THEN a.saldo_disponivel
                WHEN operacao <> 'D' AND NOT isnan(c.saldo_disponivel) THEN c.saldo_disponivel END AS saldo_disponivel
    FROM booked_once AS t
    LEFT JOIN account_rows AS a ON a.num_conta = t.num_conta
    LEFT JOIN contas_alteracoes AS c ON c.num_conta = t.num_conta AND epoch_us(data_alteracao) <= epoch_us(instant)
    WHERE t.num_conta IS NOT NULL AND instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_transacao ORDER BY data_alteracao DESC, cod_alteracao DESC) = 1)
