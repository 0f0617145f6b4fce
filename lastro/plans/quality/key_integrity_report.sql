SELECT table_name, key_column,
       sum(all_rows)::BIGINT AS row_count,
       coalesce(sum(all_rows) FILTER (code IS NULL), 0)::BIGINT AS null_key_rows,
       count(code) AS distinct_keys,
       count(code) FILTER (all_rows > 1) AS repeated_keys,
       count(code) FILTER (different_rows > 1) AS conflicting_keys,
       sum(all_rows - different_rows)::BIGINT AS surplus_copies
FROM (SELECT table_name, cells[1].name AS key_column, cells[1].value AS code,
             count(*) AS all_rows, count(DISTINCT cells) AS different_rows
      FROM raw_rows GROUP BY ALL)
GROUP BY ALL
