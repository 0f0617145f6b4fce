SELECT group_id, group_size,
       count(*) AS applying_codes,
       sum(c.proposal_count)::BIGINT AS proposal_count,
       sum(c.approved_count)::BIGINT AS approved_count,
       sum(c.approved_count) / sum(c.proposal_count) * 100 AS approval_rate,
       fsum(c.approved_amount) AS approved_amount,
       max(c.approved_amount) AS largest_code_amount
FROM customer_identity_groups JOIN customer_overview AS c USING (cod_cliente)
WHERE c.proposal_count > 0
GROUP BY group_id, group_size
