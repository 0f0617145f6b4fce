SELECT coalesce(uf, '(none)') AS uf,
       coalesce(tipo_cliente, '(none)') AS tipo_cliente,
       CASE WHEN idade BETWEEN 0 AND 24 THEN '0-24' WHEN idade BETWEEN 25 AND 39 THEN '25-39'
            WHEN idade BETWEEN 40 AND 59 THEN '40-59' WHEN idade >= 60 THEN '60+' ELSE '(none)' END AS age_band,
       count(*) AS customer_count,
       median(tempo_como_cliente_meses::DOUBLE) AS median_tenure_months,
       coalesce(sum(accounts), 0)::BIGINT AS account_count,
       coalesce(fsum(balance), 0) AS total_balance
FROM customer_profile
LEFT JOIN (SELECT cod_cliente, count(*) AS accounts, fsum(saldo_disponivel) AS balance
           FROM account_rows GROUP BY ALL) USING (cod_cliente)
GROUP BY 1, 2, 3
