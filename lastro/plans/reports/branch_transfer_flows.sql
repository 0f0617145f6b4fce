WITH flows AS (
    SELECT payer.cod_agencia AS from_branch, payee.cod_agencia AS to_branch,
           count(*) AS transfer_count, count(DISTINCT t.num_conta) AS payer_count, fsum(-amount) AS sent_amount
    FROM booked_once AS t
    JOIN branch_accounts AS payer ON payer.num_conta = t.num_conta
    JOIN branch_accounts AS payee ON payee.num_conta = conta_destino
    WHERE amount < 0 AND t.num_conta <> conta_destino
    GROUP BY ALL)
SELECT there.*, there.sent_amount - coalesce(back.sent_amount, 0) AS net_amount
FROM flows AS there
LEFT JOIN flows AS back ON back.from_branch = there.to_branch AND back.to_branch = there.from_branch
