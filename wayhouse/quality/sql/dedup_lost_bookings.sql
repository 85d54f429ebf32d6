WITH departures AS (
    SELECT trip_id, parsed_date AS departure_date, parsed_time AS departure_time, count(*) AS row_count,
        count(DISTINCT customer_id) AS customers, count(DISTINCT flight_number) AS flight_numbers
    FROM (${parsed_flights})
    WHERE NOT malformed
    GROUP BY ALL
)
SELECT d.*, k.customer_id AS kept_customer_id, k.flight_number AS kept_flight_number
FROM departures AS d
JOIN (${current_flights}) AS k
    ON d.trip_id IS NOT DISTINCT FROM k.trip_id
    AND d.departure_date IS NOT DISTINCT FROM k.departure_date
    AND d.departure_time IS NOT DISTINCT FROM k.departure_time
WHERE d.customers > 1 OR d.flight_numbers > 1
