-- All transaction rows with their instant, month, amount without NaN, and clipped amount.
SELECT t.*,
       instant,
       coalesce(strftime(instant, '%Y-%m'), 'NaT') AS mes_ano,
       CASE WHEN NOT isnan(valor_transacao) THEN valor_transacao END AS amount,
       CASE WHEN amount > 1000000 THEN 1000000 WHEN amount < -1000000 THEN -1000000 ELSE amount END AS clipped,
       make_timestamp(epoch_us(data_registro)) AS registered
FROM transacoes AS t
LEFT JOIN parsed_times ON raw = data_transacao
