WITH remaining AS (
    WITH bad AS (SELECT unnest([DATE '2024-12-31', DATE '2025-01-31'])),
    aircrafts AS (FROM main.aircrafts WHERE loaded_on NOT IN (FROM bad)),
    airlines AS (FROM main.airlines WHERE loaded_on NOT IN (FROM bad)),
    airports AS (FROM main.airports WHERE loaded_on NOT IN (FROM bad)),
    customers AS (FROM main.customers WHERE loaded_on NOT IN (FROM bad)),
    hotel AS (FROM main.hotel WHERE loaded_on NOT IN (FROM bad)),
    flight_bookings AS (FROM main.flight_bookings WHERE loaded_on NOT IN (FROM bad)),
    hotel_bookings AS (FROM main.hotel_bookings WHERE loaded_on NOT IN (FROM bad))
    FROM (${mart_rows})
)
SELECT
    coalesce(built.table_name, remaining.table_name) AS table_name,
    coalesce(built.row_key, remaining.row_key) AS row_key,
    CASE WHEN remaining.content IS NULL THEN 'removed' WHEN built.content IS NULL THEN 'restored' ELSE 'changed' END
        AS action,
    built.price AS price_before, remaining.price AS price_after
FROM (${mart_rows}) AS built
FULL JOIN remaining ON built.table_name = remaining.table_name AND built.row_key IS NOT DISTINCT FROM remaining.row_key
WHERE built.content IS DISTINCT FROM remaining.content
