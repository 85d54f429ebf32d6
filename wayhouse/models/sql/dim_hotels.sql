SELECT ${key_of_parts} AS sk_hotel_id, hotel_id AS nk_hotel_id,
    hotel_name, hotel_address, city, country, hotel_score, ${audit_columns},
    'source_system' AS record_source, TIMESTAMP '2025-02-01 20:00:00' AS dwh_loaded_at
FROM (SELECT *, [hotel_id::VARCHAR, hotel_name, city, country] AS parts FROM (${current_hotels}))
