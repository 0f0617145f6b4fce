SELECT table_name, pattern_number, state_code,
       state_code IN (SELECT code FROM state_names) AS is_state,
       count(*) AS row_count,
       count(*) FILTER (before_postcode <> state_code OR last_word <> state_code) AS disputed_count
FROM (
    SELECT *,
           CASE WHEN after_slash IS NOT NULL THEN 1 WHEN before_postcode IS NOT NULL THEN 2
                WHEN last_word IS NOT NULL THEN 3 ELSE 0 END::BIGINT AS pattern_number,
           coalesce(after_slash, before_postcode, last_word, 'none') AS state_code
    FROM (SELECT 'clientes' AS table_name, endereco FROM clientes
          UNION ALL SELECT 'colaboradores', endereco FROM colaboradores)
    LEFT JOIN address_codes USING (endereco))
GROUP BY table_name, pattern_number, state_code
