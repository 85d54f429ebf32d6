SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY trips) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (DATE '2025-01-31' - max(travel_date))::INT AS recency_days,
        count(DISTINCT trip_id) AS trips, sum(coalesce(price, 0))::DECIMAL(28, 2) AS spend
    FROM (${current_bookings})
    WHERE customer_id IS NOT NULL AND travel_date <= DATE '2025-01-31'
    GROUP BY customer_id
)
