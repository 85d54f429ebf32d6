SELECT
    if(table_name = 'hotel', 'stg_hotels', 'stg_' || table_name) AS view_name, column_name, 'staging' AS schema_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY cells.ordinal))::INT AS ordinal,
    count(row_of) AS row_count, count(row_of) - count(cell) AS null_count
FROM (${source_cells}) AS cells
WHERE table_name || '.' || column_name NOT IN ('customers.birthdate', 'airports.country', 'aircrafts.seats')
GROUP BY table_name, column_name, cells.ordinal
