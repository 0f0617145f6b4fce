SELECT cod_agencia,
       count(DISTINCT cod_colaborador) AS employee_count,
       count(cod_proposta) AS proposal_count,
       count(DISTINCT cod_cliente) AS customer_count,
       count(*) FILTER (approved) AS approved_count,
       coalesce(fsum(valor_proposta) FILTER (approved), 0) AS approved_amount,
       approved_count / nullif(proposal_count, 0) * 100 AS approval_rate
FROM agencias
LEFT JOIN (SELECT DISTINCT * FROM colaborador_agencia) USING (cod_agencia)
LEFT JOIN proposals_once USING (cod_colaborador)
GROUP BY cod_agencia
