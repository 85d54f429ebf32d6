SELECT ${key_of_parts} AS sk_aircraft_id, aircraft_id AS nk_aircraft_id,
    aircraft_name, aircraft_icao AS icao_code, ${audit_columns}
FROM (SELECT *, [aircraft_id, aircraft_name] AS parts FROM (${current_aircrafts}))
