SELECT table_name, name AS column_name, count(*) AS row_count, column_count,
       count(*) - count(kept) AS null_count,
       count(DISTINCT kept) AS distinct_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (regexp_full_match(value, ' *')) END AS blank_count,
       CASE WHEN kind = 'VARCHAR' THEN max(length(value)) END AS max_length
FROM (
    SELECT *, CASE WHEN kind <> 'DOUBLE' THEN value WHEN value = '-0.0' THEN '0.0'
                   WHEN value NOT IN ('nan', '-nan') THEN value END AS kept
    FROM (SELECT table_name, len(cells) AS column_count, unnest(cells, recursive := true) FROM raw_rows))
GROUP BY table_name, name, kind, column_count
