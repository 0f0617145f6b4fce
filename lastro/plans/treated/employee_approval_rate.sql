SELECT cod_colaborador,
       count(*) FILTER (approved) AS num_aprovadas,
       count(*) AS total_propostas,
       num_aprovadas / total_propostas * 100 AS taxa_aprovacao_colab
FROM proposal_rows
WHERE cod_colaborador IS NOT NULL
GROUP BY cod_colaborador
