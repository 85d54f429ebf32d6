WITH calendar AS (${dim_date})
SELECT
    ${key_of_parts} AS sk_hotel_booking_id, sk_customer_id, sk_hotel_id,
    arrival.date_id AS check_in_date_id, leaving.date_id AS check_out_date_id,
    trip_id AS nk_trip_id, check_in_date, check_out_date, price, breakfast_included,
    (check_out_date - check_in_date)::INT AS duration_nights, ${audit_columns},
    arrival.week_of_year AS check_in_week, arrival.year_actual AS check_in_year,
    arrival.quarter_actual AS check_in_quarter, arrival.month_name AS check_in_month,
    arrival.weekend_indr AS check_in_weekend
FROM (SELECT *, [trip_id::VARCHAR, check_in_date::VARCHAR, check_out_date::VARCHAR] AS parts FROM (${current_stays}))
LEFT JOIN (${dim_customers}) ON customer_id = nk_customer_id
LEFT JOIN (${dim_hotels}) ON hotel_id = nk_hotel_id
LEFT JOIN calendar AS arrival ON check_in_date = arrival.date_actual
LEFT JOIN calendar AS leaving ON check_out_date = leaving.date_actual
