SELECT table_name || '_tratado' AS table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (coalesce(value, '') = '') AS empty_count,
       CASE WHEN kind = 'VARCHAR' THEN coalesce(sum(length(value)), 0)::BIGINT END AS char_count
FROM treated_cells AS c
GROUP BY c.table_name, column_name, kind
