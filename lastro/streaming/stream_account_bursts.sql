WITH marked AS (
    SELECT *, coalesce(instant > lag(instant) OVER account + INTERVAL 600 SECONDS, true) AS starts
    FROM booked_once
    WHERE num_conta IS NOT NULL AND registered <= instant + INTERVAL 72 HOURS
    WINDOW account AS (PARTITION BY num_conta ORDER BY instant))
SELECT num_conta, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS transaction_count,
       fsum(if(amount < 0, -amount, 0)) AS outflow
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY num_conta ORDER BY instant) AS run FROM marked)
GROUP BY num_conta, run
HAVING transaction_count >= 5
