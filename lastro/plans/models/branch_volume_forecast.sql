WITH routed AS (
    SELECT cod_agencia, year(instant) * 12 + month(instant) AS number, clipped
    FROM booked_rows JOIN branch_accounts USING (num_conta)
    WHERE instant < TIMESTAMP '2025-01-01'
), history AS (
    SELECT cod_agencia, number - 2025 * 12 AS x, coalesce(fsum(clipped), 0) AS y
    FROM (SELECT cod_agencia, unnest(generate_series(min(number), 2025 * 12)) AS number FROM routed GROUP BY 1)
    LEFT JOIN routed USING (cod_agencia, number)
    GROUP BY ALL
), trends AS (
    SELECT cod_agencia, count(*) AS history_months, if(count(*) = 1, 0, regr_slope(y, x)) AS monthly_slope,
           avg(x) AS mean_x, avg(y) AS mean_y, unnest([1, 2, 3]) AS ahead
    FROM history GROUP BY 1)
SELECT cod_agencia, '2025-0' || ahead AS mes_ano, history_months, monthly_slope,
       mean_y + monthly_slope * (ahead - mean_x) AS forecast_amount
FROM trends
