SELECT minutes.*, count(departure_time) AS departures, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM (${dim_time}) AS minutes
LEFT JOIN (${current_flights})
    ON hour(departure_time::TIME) = minutes.hour AND minute(departure_time::TIME) = minutes.minute
GROUP BY ALL
