SELECT coalesce(strftime(instant, '%Y-Q') || quarter(instant), 'NaT') AS quarter_label,
       coalesce(isodow(instant), 0) AS weekday,
       coalesce(uf, '(none)') AS uf,
       coalesce(tipo_cliente, '(none)') AS tipo_cliente,
       count(cod_transacao) AS transaction_count,
       coalesce(fsum(clipped), 0) AS net_amount,
       count(cod_proposta) AS proposal_count,
       count(*) FILTER (approved) AS approved_count,
       coalesce(fsum(valor_proposta) FILTER (approved), 0) AS approved_amount
FROM (
    SELECT cod_transacao, instant, cod_cliente, clipped FROM booked_once LEFT JOIN contas USING (num_conta)
    UNION ALL BY NAME
    SELECT cod_proposta, instant, cod_cliente, approved, valor_proposta FROM proposals_once)
LEFT JOIN customer_profile USING (cod_cliente)
GROUP BY ALL
