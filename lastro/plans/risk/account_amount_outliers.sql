SELECT cod_transacao, num_conta, amount AS valor_transacao,
       avg(amount) OVER account AS account_mean,
       stddev_samp(amount) OVER account AS account_stddev,
       (amount - account_mean) / account_stddev AS z_score
FROM booked_once
WHERE num_conta IS NOT NULL AND amount IS NOT NULL
WINDOW account AS (PARTITION BY num_conta)
QUALIFY count(DISTINCT amount) OVER account > 1 AND abs(z_score) > 3
