SELECT * EXCLUDE (instant, approved),
       CASE WHEN NOT approved THEN 0
            WHEN cod_colaborador IS NOT NULL THEN avg(approved::INT) OVER (PARTITION BY cod_colaborador) * 100
       END AS taxa_aprovacao_colab,
       CASE WHEN NOT approved THEN 0
            WHEN cod_cliente IS NOT NULL THEN avg(approved::INT) OVER (PARTITION BY cod_cliente) * 100
       END AS taxa_aprovacao_cliente,
       CASE WHEN cod_cliente IS NOT NULL AND status_proposta IS NOT NULL
            THEN avg(valor_proposta) OVER (PARTITION BY cod_cliente, status_proposta)
       END AS media_status_cliente,
       CASE WHEN cod_cliente IS NOT NULL THEN count(*) OVER (PARTITION BY cod_cliente) END AS total_propostas_cliente,
       valor_proposta - media_status_cliente AS diferenca_media_cliente
FROM proposal_rows
