SELECT mes_ano,
       count(*) AS row_count,
       count(*) FILTER (amount <> clipped) AS clipped_count,
       coalesce(fsum(clipped), 0) AS valor_transacao_evolucao
FROM booked_rows
GROUP BY mes_ano
