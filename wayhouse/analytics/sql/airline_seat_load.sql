WITH departures AS (
    SELECT airline_id, flight_number, parsed_date, count(DISTINCT [trip_id, customer_id]) AS aboard, max(seats) AS room
    FROM (${parsed_flights}) LEFT JOIN (${current_aircrafts}) USING (aircraft_id)
    WHERE COLUMNS(['trip_id', 'airline_id', 'flight_number', 'parsed_date']) IS NOT NULL
    GROUP BY ALL
)
SELECT airline_id, date_trunc('month', parsed_date)::DATE AS departure_month, count(*) AS departures,
    sum(aboard)::BIGINT AS passengers, sum(room)::BIGINT AS seats, sum(aboard) / sum(room) AS load_factor
FROM departures
WHERE room > 0
GROUP BY ALL
