SELECT hotel_id, night, count(*) AS rooms, count(*) FILTER (night = check_in_date) AS arrivals,
    count(*) FILTER (breakfast_included) AS breakfast_rooms
FROM (${hotel_nights})
WHERE hotel_id IS NOT NULL
GROUP BY ALL
