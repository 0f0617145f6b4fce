SELECT cod_proposta, p.cod_cliente, p.instant AS data_proposta, valor_proposta,
       count(cod_transacao) AS transaction_count,
       coalesce(fsum(amount) FILTER (amount > 0), 0) AS inflow,
       coalesce(fsum(-amount) FILTER (amount < 0), 0) AS outflow,
       valor_proposta / nullif(inflow, 0) AS amount_to_inflow
FROM proposals_once AS p
LEFT JOIN (SELECT * FROM booked_once JOIN contas USING (num_conta)) AS t
       ON t.cod_cliente = p.cod_cliente AND t.instant < p.instant AND t.instant >= p.instant - INTERVAL 90 DAYS
WHERE p.cod_cliente IS NOT NULL AND p.instant IS NOT NULL
GROUP BY 1, 2, 3, 4
