-- Every cell of the seven source tables as text, with its column's position and whether that is a text column.
-- A column of an empty table is listed once, with a null row_of.
WITH cells AS (
    SELECT 'aircrafts' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM aircrafts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'airlines', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM airlines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'airports', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM airports) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hotel', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'flight_bookings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_bookings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hotel_bookings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel_bookings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT 'aircrafts' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE aircrafts)
    UNION ALL SELECT 'airlines', row_number() OVER (), * FROM (DESCRIBE airlines)
    UNION ALL SELECT 'airports', row_number() OVER (), * FROM (DESCRIBE airports)
    UNION ALL SELECT 'customers', row_number() OVER (), * FROM (DESCRIBE customers)
    UNION ALL SELECT 'hotel', row_number() OVER (), * FROM (DESCRIBE hotel)
    UNION ALL SELECT 'flight_bookings', row_number() OVER (), * FROM (DESCRIBE flight_bookings)
    UNION ALL SELECT 'hotel_bookings', row_number() OVER (), * FROM (DESCRIBE hotel_bookings)
)
SELECT table_name, column_name, ordinal, column_type = 'VARCHAR' AS is_text, cell, cells.table_name AS row_of
FROM described LEFT JOIN cells USING (table_name, column_name)
