WITH bookings AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, product, provider) AS uses FROM (${current_bookings})
)
SELECT
    customer_id, count(*) FILTER (product = 'flight') AS flights, count(*) FILTER (product = 'hotel') AS stays,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS spend, min(travel_date) AS first_travel, max(travel_date) AS last_travel,
    first(provider ORDER BY uses DESC, provider)
        FILTER (product = 'flight' AND provider IS NOT NULL) AS favourite_airline_id,
    first(provider ORDER BY uses DESC, provider)
        FILTER (product = 'hotel' AND provider IS NOT NULL) AS favourite_hotel_id
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
LEFT JOIN bookings USING (customer_id)
GROUP BY customer_id
