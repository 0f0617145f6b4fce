-- DuckDB counts edits in bytes, which equal code points for Portuguese names once their accents are gone.
WITH people AS (
    SELECT cod_cliente, day,
           trim(regexp_replace(lower(strip_accents(primeiro_nome || ' ' || ultimo_nome)), ' +', ' ', 'g'), ' ') AS name
    FROM clientes JOIN parsed_days ON raw = data_nascimento
    WHERE day <> DATE '1900-01-01' AND name <> '')
SELECT a.cod_cliente AS cod_cliente_a, b.cod_cliente AS cod_cliente_b, a.day AS data_nascimento,
       levenshtein(a.name, b.name) AS name_distance
FROM people AS a
JOIN people AS b ON a.day = b.day AND a.cod_cliente < b.cod_cliente
WHERE name_distance <= 2
