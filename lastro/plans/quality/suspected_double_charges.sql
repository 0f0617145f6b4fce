SELECT cod_transacao, num_conta, instant AS data_transacao, amount AS valor_transacao,
       lag(cod_transacao) OVER alike AS previous_id,
       (epoch_us(instant) - lag(epoch_us(instant)) OVER alike) / 1e6 AS gap_seconds
FROM booked_once
WHERE num_conta IS NOT NULL AND instant IS NOT NULL AND amount < 0
WINDOW alike AS (PARTITION BY num_conta, amount, nome_transacao ORDER BY instant, cod_transacao)
QUALIFY gap_seconds <= 120
