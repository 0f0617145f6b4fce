SELECT cod_cliente, status_proposta,
       count(*) AS status_count,
       avg(valor_proposta) AS media_status_cliente,
       (sum(count(*)) OVER customer)::BIGINT AS total_propostas_cliente,
       sum(count(*) FILTER (approved)) OVER customer / total_propostas_cliente * 100 AS taxa_aprovacao_cliente
FROM proposal_rows
WHERE cod_cliente IS NOT NULL
GROUP BY cod_cliente, status_proposta
WINDOW customer AS (PARTITION BY cod_cliente)
QUALIFY status_proposta IS NOT NULL
