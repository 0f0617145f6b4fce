-- All proposal rows without NaN, with their instant and whether they were approved.
SELECT p.* REPLACE (
           CASE WHEN NOT isnan(valor_proposta) THEN valor_proposta END AS valor_proposta,
           CASE WHEN NOT isnan(valor_entrada) THEN valor_entrada END AS valor_entrada,
           CASE WHEN NOT isnan(taxa_juros_mensal) THEN taxa_juros_mensal END AS taxa_juros_mensal),
       instant,
       status_proposta IS NOT DISTINCT FROM 'Aprovada' AS approved
FROM propostas_credito AS p
LEFT JOIN parsed_times ON raw = data_proposta
