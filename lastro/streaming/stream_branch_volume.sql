SELECT cod_agencia, instant::DATE AS transaction_day, count(*) AS row_count,
       coalesce(fsum(amount), 0) AS volume_transacoes
FROM booked_rows JOIN branch_accounts USING (num_conta)
WHERE registered <= instant + INTERVAL 72 HOURS
GROUP BY ALL
