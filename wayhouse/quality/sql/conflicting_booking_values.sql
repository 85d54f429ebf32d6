-- Each value is wrapped in a list, so that null counts as a distinct value too.
WITH flights AS (
    SELECT count(DISTINCT [COLUMNS('^(flight_|seat_|travel_|price|customer_|air).*')]) > 1
    FROM (${parsed_flights})
    WHERE NOT malformed
    GROUP BY trip_id, parsed_date, parsed_time
    HAVING count(*) > 1
),
stays AS (
    SELECT count(DISTINCT [COLUMNS('^(customer_|hotel_|check_out_|price|breakfast_).*')]) > 1
    FROM (${parsed_stays})
    WHERE NOT malformed
    GROUP BY trip_id, parsed_in
    HAVING count(*) > 1
)
SELECT 'flight_bookings' AS source_table, column_name, (SELECT count(*) FROM flights) AS redelivered, conflicting
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM flights) UNPIVOT (conflicting FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'hotel_bookings', column_name, (SELECT count(*) FROM stays), conflicting
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM stays) UNPIVOT (conflicting FOR column_name IN (COLUMNS(*)))
