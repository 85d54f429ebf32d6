SELECT 'flight_bookings' AS source_table, 'travel_class' AS column_name, travel_class AS bad_value,
    count(*) AS row_count, max(loaded_on) AS last_loaded_on
FROM flight_bookings
WHERE travel_class NOT IN ('Economy', 'Business', 'First')
GROUP BY travel_class
UNION ALL
SELECT 'customers', 'customer_gender', customer_gender, count(*), max(loaded_on)
FROM customers
WHERE customer_gender NOT IN ('M', 'F', 'Other')
GROUP BY customer_gender
