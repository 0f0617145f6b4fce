WITH routed AS (
    SELECT cod_agencia, date_trunc('month', instant) AS month, num_conta, clipped
    FROM booked_rows JOIN branch_accounts USING (num_conta)
    WHERE instant IS NOT NULL
), calendar AS (
    SELECT cod_agencia, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM routed GROUP BY cod_agencia)
SELECT cod_agencia, strftime(month, '%Y-%m') AS mes_ano,
       count(num_conta) AS row_count,
       count(DISTINCT num_conta) AS active_accounts,
       coalesce(fsum(clipped) FILTER (clipped > 0), 0) AS inflow,
       coalesce(fsum(-clipped) FILTER (clipped < 0), 0) AS outflow,
       inflow - outflow AS net_amount,
       net_amount - lag(net_amount) OVER history AS net_change,
       fsum(net_amount) OVER history AS running_net
FROM calendar LEFT JOIN routed USING (cod_agencia, month)
GROUP BY cod_agencia, month
WINDOW history AS (PARTITION BY cod_agencia ORDER BY month)
