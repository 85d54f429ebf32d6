SELECT ${key_of_parts} AS sk_airport_id, airport_id AS nk_airport_id,
    airport_name, city, latitude, longitude, ${audit_columns}
FROM (
    SELECT *, [
        airport_id::VARCHAR,
        airport_name,
        city,
        rtrim(rtrim(try_cast(latitude::VARCHAR AS DECIMAL(38, 6))::VARCHAR, '0'), '.'),
        rtrim(rtrim(try_cast(longitude::VARCHAR AS DECIMAL(38, 6))::VARCHAR, '0'), '.')
    ] AS parts
    FROM (${current_airports})
)
