SELECT *, (ntile(4) OVER (ORDER BY total_spend DESC, customer_id))::INT AS segment
FROM (
    SELECT
        customer_id,
        coalesce(sum(price) FILTER (product = 'flight'), 0)::DECIMAL(28, 2) AS flight_spend,
        coalesce(sum(price) FILTER (product = 'hotel'), 0)::DECIMAL(28, 2) AS hotel_spend,
        coalesce(sum(price), 0)::DECIMAL(38, 2) AS total_spend
    FROM (${current_bookings})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
