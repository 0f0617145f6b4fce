WITH RECURSIVE holders AS (
    SELECT cod_cliente, regexp_replace(cpfcnpj, '[^0-9]', '', 'g') AS identifier
    FROM clientes
    WHERE length(identifier) IN (11, 14) AND replace(identifier, identifier[1], '') <> ''
    UNION ALL
    SELECT cod_cliente, lower(trim(email, ' ')) FROM clientes WHERE contains(email, '@')
), reached AS (
    SELECT cod_cliente, cod_cliente AS other FROM clientes
    UNION
    SELECT reached.cod_cliente, b.cod_cliente
    FROM reached JOIN holders AS a ON a.cod_cliente = other JOIN holders AS b USING (identifier))
SELECT cod_cliente, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY cod_cliente
