SELECT coalesce(strftime(instant, '%Y-%m'), 'NaT') AS mes_ano,
       count(*) AS proposal_count,
       count(*) FILTER (approved) AS approved_count,
       count(*) FILTER (status_proposta = 'Recusada') AS refused_count,
       count(*) FILTER (status_proposta IN ('Enviada', 'Em análise')) AS open_count,
       count(*) FILTER (coalesce(status_proposta, '') NOT IN ('Aprovada', 'Recusada', 'Enviada', 'Em análise'))
           AS other_count,
       approved_count / proposal_count * 100 AS approval_rate,
       coalesce(fsum(valor_proposta) FILTER (approved), 0) AS approved_amount,
       sum(taxa_juros_mensal * valor_proposta) FILTER (approved AND valor_proposta > 0)
           / sum(valor_proposta) FILTER (approved AND valor_proposta > 0 AND taxa_juros_mensal IS NOT NULL)
           AS weighted_interest
FROM proposals_once
GROUP BY 1
