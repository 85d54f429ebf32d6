-- The flights with a trip, date, time and both airports, numbered within their trip.
SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY departure_date, departure_time) AS leg
FROM (${current_flights})
WHERE COLUMNS(['trip_id', 'departure_date', 'departure_time', 'airport_src', 'airport_dst']) IS NOT NULL
