SELECT CASE grouping(place, kind) WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' WHEN 2 THEN 'type' ELSE 'bank' END
           AS grain,
       coalesce(place, '(all)') AS uf,
       coalesce(kind, '(all)') AS tipo_agencia,
       count(DISTINCT cod_agencia) AS branch_count,
       count(num_conta) AS num_contas,
       avg(saldo_disponivel) AS saldo_medio,
       coalesce(fsum(volume), 0) AS volume_transacoes
FROM (SELECT cod_agencia, coalesce(state, uf, '(none)') AS place, coalesce(tipo_agencia, '(none)') AS kind
      FROM agencias LEFT JOIN state_names ON code = uf)
LEFT JOIN account_rows USING (cod_agencia)
LEFT JOIN (SELECT num_conta, fsum(amount) AS volume FROM booked_rows GROUP BY ALL) USING (num_conta)
GROUP BY CUBE (place, kind)
HAVING branch_count > 0
