-- Every customer adopts the least label among their companions until nothing changes.
WITH RECURSIVE members AS (
    SELECT trip_id, customer_id FROM flight_bookings WHERE customer_id IS NOT NULL
    UNION
    SELECT trip_id, customer_id FROM hotel_bookings WHERE customer_id IS NOT NULL
),
companions AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM members AS a JOIN members AS b ON a.trip_id = b.trip_id AND a.customer_id <> b.customer_id
),
labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM members
    UNION ALL
    SELECT other, min(fresh.group_id)
    FROM labels AS fresh
    JOIN companions ON fresh.customer_id = one
    JOIN recurring.labels AS held ON held.customer_id = other
    WHERE fresh.group_id < held.group_id
    GROUP BY other
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
