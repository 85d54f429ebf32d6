SELECT DISTINCT ON (airline_id) *
FROM airlines
ORDER BY loaded_on DESC, airline_name, country, airline_iata, airline_icao, "alias"
