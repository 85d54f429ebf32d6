SELECT customer_country, customer_gender, if(years BETWEEN 0 AND 110, floor(years / 10) * 10, NULL)::INT AS age_band,
    count(*) AS bookings, sum(price)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT *, floor((strftime(departure_date, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) / 10000) AS years
    FROM (${current_flights}) LEFT JOIN (${customers_with_birthdates}) USING (customer_id)
)
GROUP BY ALL
