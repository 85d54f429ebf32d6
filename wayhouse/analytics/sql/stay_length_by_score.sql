SELECT
    if(hotel_score BETWEEN 1 AND 5, floor(hotel_score), NULL)::INT AS score_band, breakfast_included,
    count(*) AS stays, avg(nights) AS avg_nights, median(nights) AS median_nights,
    sum(price)::DOUBLE / sum(nights) FILTER (price IS NOT NULL) AS price_per_night
FROM (SELECT *, check_out_date - check_in_date AS nights FROM (${current_stays}))
LEFT JOIN (${current_hotels}) USING (hotel_id)
WHERE nights > 0
GROUP BY ALL
