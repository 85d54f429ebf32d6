SELECT trip_id, departure_date, departure_time, f.customer_id, price,
    c.loaded_on AS known_since, customer_family_name, customer_country
FROM (${current_flights}) AS f
LEFT JOIN (${daily_customer_records}) AS c ON f.customer_id = c.customer_id AND c.loaded_on <= f.departure_date
QUALIFY row_number() OVER (PARTITION BY trip_id, departure_date, departure_time ORDER BY c.loaded_on DESC) = 1
