-- A key changes exactly when one of the hashed values does, so the values are compared instead of their hash.
WITH records(dimension, id, loaded_on, hashed) AS (
    SELECT 'dim_customers', customer_id::VARCHAR, loaded_on,
        [customer_first_name, customer_family_name, customer_country]
    FROM (${daily_customer_records})
    UNION ALL
    SELECT 'dim_airlines', airline_id::VARCHAR, loaded_on, [airline_icao, airline_name]
    FROM (SELECT DISTINCT ON (airline_id, loaded_on) * FROM airlines ORDER BY ALL)
    UNION ALL
    SELECT 'dim_aircrafts', aircraft_id, loaded_on, [aircraft_name]
    FROM (SELECT DISTINCT ON (aircraft_id, loaded_on) * FROM aircrafts ORDER BY ALL)
    UNION ALL
    SELECT 'dim_airports', airport_id::VARCHAR, loaded_on,
        [airport_name, city, try_cast(latitude::VARCHAR AS DECIMAL(38, 6))::VARCHAR,
            try_cast(longitude::VARCHAR AS DECIMAL(38, 6))::VARCHAR]
    FROM (SELECT DISTINCT ON (airport_id, loaded_on) * FROM airports ORDER BY ALL)
    UNION ALL
    SELECT 'dim_hotels', hotel_id::VARCHAR, loaded_on, [hotel_name, city, country]
    FROM (SELECT DISTINCT ON (hotel_id, loaded_on) * FROM hotel ORDER BY ALL)
)
SELECT dimension, date_trunc('month', loaded_on)::DATE AS load_month, count(*) AS records,
    count(*) FILTER (before IS NULL) AS new_ids,
    count(*) FILTER (before IS NOT NULL AND before IS DISTINCT FROM hashed) AS rotated_keys
FROM (SELECT *, lag(hashed) OVER (PARTITION BY dimension, id ORDER BY loaded_on) AS before FROM records)
WHERE id IS NOT NULL
GROUP BY ALL
