SELECT
    file_id, line_no, cell['hotel_id']::BIGINT AS hotel_id, cell['hotel_name'] AS hotel_name,
    cell['hotel_address'] AS hotel_address, cell['city'] AS city, cell['country'] AS country,
    cell['hotel_score']::DOUBLE AS hotel_score, file_date AS loaded_on
FROM (${parsed_lines})
WHERE accepted AND source_table = 'hotel'
