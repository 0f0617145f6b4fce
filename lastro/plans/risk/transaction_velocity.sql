SELECT cod_transacao, num_conta, instant AS data_transacao,
       count(*) OVER last_day AS count_24h,
       fsum(if(amount < 0, -amount, 0)) OVER last_day AS outflow_24h
FROM booked_once
WHERE num_conta IS NOT NULL AND instant IS NOT NULL
WINDOW last_day AS (PARTITION BY num_conta ORDER BY epoch_us(instant) RANGE 86399999999 PRECEDING)
