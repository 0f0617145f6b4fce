SELECT num_conta, cod_cliente, cod_agencia, saldo_disponivel, last_activity,
       (epoch_us(TIMESTAMP '2025-01-01 12:00:00') - epoch_us(last_activity)) // 86400000000 AS idle_days
FROM account_rows
LEFT JOIN (SELECT num_conta, max(instant) AS last_activity
           FROM booked_rows WHERE instant <= TIMESTAMP '2025-01-01 12:00:00' GROUP BY ALL) USING (num_conta)
WHERE idle_days IS NULL OR idle_days >= 180
