WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', travel_date)::DATE AS active_month
    FROM (${current_bookings})
    WHERE customer_id IS NOT NULL AND travel_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id)
GROUP BY cohort_month, active_month, cohort_size
