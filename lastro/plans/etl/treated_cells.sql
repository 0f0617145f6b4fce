-- Every value of the seven treated tables as text, with its column's position and type.
SELECT table_name, cell.name AS column_name, column_position, cell.kind, cell.value
FROM (SELECT table_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_position FROM treated_rows)
