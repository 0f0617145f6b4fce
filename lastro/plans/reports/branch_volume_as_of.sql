WITH placed AS (
    SELECT amount, a.cod_agencia AS listed_at,
           CASE WHEN cod_alteracao IS NULL THEN a.cod_agencia WHEN operacao <> 'D' THEN c.cod_agencia END AS held_by
    FROM transaction_ratio_as_of AS t
    JOIN booked_once USING (cod_transacao)
    LEFT JOIN contas AS a ON a.num_conta = t.num_conta
    LEFT JOIN (SELECT DISTINCT * FROM contas_alteracoes) AS c USING (cod_alteracao))
SELECT cod_agencia,
       coalesce(entries, 0) AS transaction_count,
       coalesce(held, 0) AS volume_transacoes,
       coalesce(held, 0) - coalesce(listed, 0) AS reattributed_amount
FROM agencias
LEFT JOIN (SELECT held_by, count(*) AS entries, fsum(amount) AS held FROM placed GROUP BY 1) ON held_by = cod_agencia
LEFT JOIN (SELECT listed_at, fsum(amount) AS listed FROM placed GROUP BY 1) ON listed_at = cod_agencia
