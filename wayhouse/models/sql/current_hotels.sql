SELECT DISTINCT ON (hotel_id) *
FROM hotel
ORDER BY loaded_on DESC, hotel_name, hotel_address, city, country, hotel_score
