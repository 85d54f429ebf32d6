SELECT country, city, date_trunc('month', night)::DATE AS stay_month, count(*) AS room_nights,
    fsum(price::DOUBLE / nights) AS revenue, fsum(price::DOUBLE / nights) / count(*) AS avg_daily_rate
FROM (${hotel_nights}) LEFT JOIN (${current_hotels}) USING (hotel_id)
WHERE price IS NOT NULL
GROUP BY ALL
