WITH records(source_table, id_value, content, loaded_on) AS (
    SELECT 'aircrafts', aircraft_id, [aircraft_name, aircraft_iata, aircraft_icao, seats::VARCHAR], loaded_on
    FROM aircrafts
    UNION ALL
    SELECT 'airlines', airline_id::VARCHAR, [airline_name, country, airline_iata, airline_icao, "alias"], loaded_on
    FROM airlines
    UNION ALL
    SELECT 'airports', airport_id::VARCHAR,
        [airport_name, city, latitude::VARCHAR, longitude::VARCHAR, country], loaded_on
    FROM airports
    UNION ALL
    SELECT 'customers', customer_id::VARCHAR,
        [customer_first_name, customer_family_name, customer_gender, customer_country, birthdate], loaded_on
    FROM customers
    UNION ALL
    SELECT 'hotel', hotel_id::VARCHAR, [hotel_name, hotel_address, city, country, hotel_score::VARCHAR], loaded_on
    FROM hotel
)
SELECT source_table, id_value, count(*) AS row_count, count(DISTINCT content) AS versions,
    min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on
FROM records
WHERE id_value IS NOT NULL
GROUP BY source_table, id_value
HAVING count(*) > 1
