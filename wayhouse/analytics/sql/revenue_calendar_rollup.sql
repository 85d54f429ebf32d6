SELECT
    CASE grouping(product, year_actual, quarter_actual, month_actual)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'product' ELSE 'total'
    END AS group_level,
    product, year_actual, quarter_actual, month_actual,
    count(*) AS bookings, count(DISTINCT customer_id) AS customers, sum(price)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT *, year(travel_date)::INT AS year_actual, quarter(travel_date)::INT AS quarter_actual,
        month(travel_date)::INT AS month_actual
    FROM (${current_bookings})
    WHERE travel_date IS NOT NULL
)
GROUP BY ROLLUP (product, year_actual, quarter_actual, month_actual)
HAVING count(*) > 0
