SELECT days.*, count(*) FILTER (product = 'flight') AS flights, count(*) FILTER (product = 'hotel') AS check_ins,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM (${dim_date}) AS days
LEFT JOIN (${current_bookings}) ON travel_date = date_actual
GROUP BY ALL
