SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY departure_month), 0) AS revenue_share
FROM (
    SELECT date_trunc('month', departure_date)::DATE AS departure_month, travel_class, count(*) AS bookings,
        sum(price)::DECIMAL(28, 2) AS revenue, avg(price) AS avg_price
    FROM (${current_flights})
    GROUP BY ALL
)
