SELECT
    table_name, column_name, count(row_of) AS row_count, count(row_of) FILTER (cell IS NULL OR cell = '') AS null_count,
    if(is_text, coalesce(sum(length(cell)), 0), NULL)::BIGINT AS text_length
FROM (${source_cells})
GROUP BY table_name, column_name, is_text
