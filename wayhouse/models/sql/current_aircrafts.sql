SELECT DISTINCT ON (aircraft_id) *
FROM aircrafts
ORDER BY loaded_on DESC, aircraft_name, aircraft_iata, aircraft_icao, seats
