-- Every row of the three source files with its key and the list of its values.
SELECT table_name, file_row, max(cell) FILTER (is_key) AS key_value, list(cell ORDER BY column_name) AS cells
FROM source_cells
GROUP BY table_name, file_row, row_no
