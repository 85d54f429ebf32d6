SELECT ${key_of_parts} AS sk_airline_id, airline_id AS nk_airline_id,
    airline_name, country, airline_icao AS icao_code, ${audit_columns}
FROM (SELECT *, [airline_id::VARCHAR, airline_icao, airline_name] AS parts FROM (${current_airlines}))
