WITH RECURSIVE kept AS (
    SELECT 0 AS pass, nome_transacao, amount FROM booked_rows WHERE nome_transacao IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT pass + 1, nome_transacao, amount
    FROM kept
    WHERE pass < 5
    WINDOW kind AS (PARTITION BY nome_transacao)
    QUALIFY min(amount) OVER kind = max(amount) OVER kind
         OR abs(amount - avg(amount) OVER kind) <= 3 * stddev_samp(amount) OVER kind)
SELECT nome_transacao,
       count(*) FILTER (pass = 0) AS amount_count,
       count(*) FILTER (pass = 5) AS kept_count,
       avg(amount) FILTER (pass = 5) AS kept_mean,
       kept_mean - 3 * coalesce(stddev_samp(amount) FILTER (pass = 5), 0) AS lower_bound,
       kept_mean + 3 * coalesce(stddev_samp(amount) FILTER (pass = 5), 0) AS upper_bound
FROM kept
GROUP BY nome_transacao
