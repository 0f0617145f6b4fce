-- Every readable time text, as a UTC instant and as the clock showed it.
SELECT raw, wall_clock, wall_clock - to_minutes(offset_minutes) AS instant
FROM (
    SELECT raw,
           TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP) AS wall_clock,
           CASE part.sign WHEN '-' THEN -1 ELSE 1 END
               * coalesce(TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT), 0) AS offset_minutes
    FROM (
        SELECT raw,
               regexp_extract(
                   raw,
                   '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                       || '(?:Z| UTC|([+-])(\d\d):([0-5]\d))?)? *$',
                   ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
        FROM (SELECT data_transacao AS raw FROM transacoes
              UNION SELECT data_proposta FROM propostas_credito
              UNION SELECT data_inclusao FROM clientes)))
