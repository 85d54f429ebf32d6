WITH days AS (
    SELECT airline_id, departure_date, count(*) AS bookings, sum(coalesce(price, 0))::DECIMAL(28, 2) AS revenue
    FROM (${current_flights})
    WHERE airline_id IS NOT NULL AND departure_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.revenue) FILTER (e.departure_date > d.departure_date - 7) AS revenue_7d,
    sum(e.revenue) FILTER (year(e.departure_date) = year(d.departure_date)) AS revenue_ytd,
    max(e.revenue) FILTER (e.departure_date = d.departure_date - 364) AS revenue_prior_year
FROM days AS d
JOIN days AS e ON d.airline_id = e.airline_id AND e.departure_date BETWEEN d.departure_date - 366 AND d.departure_date
GROUP BY ALL
