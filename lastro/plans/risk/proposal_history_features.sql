SELECT cod_proposta, instant AS data_proposta,
       CASE WHEN cod_cliente IS NOT NULL THEN count(*) OVER customer END AS customer_prior_count,
       CASE WHEN cod_cliente IS NOT NULL THEN avg(approved::INT) OVER customer * 100 END AS customer_prior_rate,
       CASE WHEN cod_cliente IS NOT NULL THEN avg(valor_proposta) OVER customer END AS customer_prior_mean,
       CASE WHEN cod_colaborador IS NOT NULL THEN count(*) OVER employee END AS employee_prior_count,
       CASE WHEN cod_colaborador IS NOT NULL THEN avg(approved::INT) OVER employee * 100 END AS employee_prior_rate
FROM proposals_once
WHERE instant IS NOT NULL
WINDOW customer AS (PARTITION BY cod_cliente ORDER BY epoch_us(instant)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       employee AS (PARTITION BY cod_colaborador ORDER BY epoch_us(instant)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
