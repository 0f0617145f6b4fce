SELECT mes_ano,
       count(*) AS row_count,
       coalesce(fsum(clipped), 0) AS valor_transacao_evolucao,
       count(*) FILTER (is_late) AS late_count,
       coalesce(fsum(clipped) FILTER (is_late), 0) AS late_amount
FROM (SELECT *, date_trunc('month', registered) > date_trunc('month', instant) AS is_late FROM booked_rows)
GROUP BY mes_ano
