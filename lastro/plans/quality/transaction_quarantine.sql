SELECT cod_transacao, t.num_conta, data_transacao, amount AS valor_transacao,
       a.num_conta IS NULL AS bad_account,
       instant IS NULL AS bad_time,
       amount IS NULL OR amount <> clipped AS bad_amount,
       count(*) AS copy_count
FROM booked_rows AS t
LEFT JOIN contas AS a ON a.num_conta = t.num_conta
WHERE bad_account OR bad_time OR bad_amount
GROUP BY ALL
