SELECT file_id, source_table,
    count(*) FILTER (accepted) AS loaded_rows, count(*) FILTER (line_no <> 1 AND NOT accepted) AS rejected_rows
FROM (${parsed_lines})
GROUP BY ALL
