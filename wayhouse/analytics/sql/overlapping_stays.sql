SELECT
    trip_id, check_in_date, customer_id, hotel_id, check_out_date,
    max(check_out_date) OVER (
        PARTITION BY customer_id ORDER BY check_in_date, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until,
    (least(check_out_date, busy_until) - check_in_date)::INT AS overlap_nights
FROM (${current_stays})
WHERE customer_id IS NOT NULL AND check_out_date > check_in_date
QUALIFY check_in_date < busy_until
