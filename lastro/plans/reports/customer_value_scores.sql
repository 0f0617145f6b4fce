SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_transaction_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY moved_amount) - 1) // count(*) OVER () AS amount_score
FROM (
    SELECT cod_cliente, max(instant) AS last_transaction_at, count(*) AS transaction_count,
           coalesce(sum(abs(clipped)::DECIMAL(18, 2)), 0)::DOUBLE AS moved_amount
    FROM booked_once JOIN contas USING (num_conta) SEMI JOIN clientes USING (cod_cliente)
    WHERE instant <= TIMESTAMP '2025-01-01 12:00:00'
    GROUP BY cod_cliente)
