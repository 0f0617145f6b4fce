SELECT window_start,
       count(*) AS row_count,
       count(*) FILTER (approved) AS approved_count,
       approved_count / row_count * 100 AS approval_rate,
       coalesce(fsum(valor_proposta) FILTER (approved), 0) AS approved_amount
FROM (SELECT *, instant::DATE - unnest(range(7))::INT AS window_start FROM proposal_rows WHERE instant IS NOT NULL)
GROUP BY window_start
