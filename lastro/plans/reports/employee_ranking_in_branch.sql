SELECT cod_agencia, cod_colaborador, nome_completo,
       coalesce(exact_amount, 0)::DOUBLE AS approved_amount,
       rank() OVER (PARTITION BY cod_agencia ORDER BY approved_amount DESC) AS branch_rank,
       approved_amount / nullif(sum(exact_amount) OVER (PARTITION BY cod_agencia), 0) AS branch_share
FROM (SELECT DISTINCT * FROM colaborador_agencia)
SEMI JOIN agencias USING (cod_agencia)
JOIN employee_profile USING (cod_colaborador)
LEFT JOIN (SELECT cod_colaborador, sum(valor_proposta::DECIMAL(18, 2)) AS exact_amount
           FROM proposals_once WHERE approved GROUP BY ALL) USING (cod_colaborador)
