SELECT mes_ano,
       coalesce(fsum(amount) FILTER (b.cod_agencia IS NOT NULL), 0) AS branch_total,
       coalesce(fsum(amount) FILTER (a.num_conta IS NOT NULL AND b.cod_agencia IS NULL), 0) AS no_branch_total,
       coalesce(fsum(amount) FILTER (a.num_conta IS NULL), 0) AS no_account_total,
       coalesce(fsum(amount - clipped), 0) AS clipped_away,
       coalesce(fsum(clipped), 0) AS monthly_total,
       coalesce(fsum(clipped) FILTER (copy_number > 1), 0) AS copy_total
FROM (SELECT *, row_number() OVER (PARTITION BY cod_transacao) AS copy_number FROM booked_rows) AS t
LEFT JOIN contas AS a ON a.num_conta = t.num_conta
LEFT JOIN agencias AS b ON b.cod_agencia = a.cod_agencia
GROUP BY mes_ano
