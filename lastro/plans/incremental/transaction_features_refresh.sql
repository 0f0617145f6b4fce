SELECT cod_transacao, num_conta, mes_ano, clipped AS valor_transacao,
       CASE WHEN num_conta IS NOT NULL THEN avg(amount) OVER account END AS valor_medio_conta,
       CASE WHEN num_conta IS NOT NULL THEN count(*) OVER account END AS freq_transacoes,
       coalesce(fsum(clipped) OVER period, 0) AS valor_transacao_evolucao,
       CASE WHEN is_new THEN 'inserted'
            WHEN bool_or(is_new) OVER period OR (num_conta IS NOT NULL AND bool_or(is_new) OVER account) THEN 'restated'
            ELSE 'kept' END AS refresh_action
FROM (SELECT *, registered >= TIMESTAMP '2024-12-31' AS is_new FROM booked_once)
WINDOW account AS (PARTITION BY num_conta), period AS (PARTITION BY mes_ano)
