WITH members AS (
    SELECT cod_cliente, date_trunc('month', wall_clock) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM clientes JOIN parsed_times ON raw = data_inclusao)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, date_trunc('month', instant)) AS months_since,
       cohort_size,
       count(DISTINCT cod_cliente) AS active_customers,
       count(DISTINCT cod_cliente) / cohort_size AS retention
FROM members JOIN contas USING (cod_cliente) JOIN booked_rows USING (num_conta)
WHERE instant >= cohort
GROUP BY 1, 2, 3
