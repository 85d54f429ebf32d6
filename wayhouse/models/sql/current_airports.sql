SELECT DISTINCT ON (airport_id) *
FROM airports
ORDER BY loaded_on DESC, airport_name, city, latitude, longitude, country
