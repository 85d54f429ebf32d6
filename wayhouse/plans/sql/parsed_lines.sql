-- Every waiting line with its cells by column name, and whether it is accepted.
WITH split AS (
    SELECT
        *,
        CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') THEN [
            nullif(if(starts_with(cell, '"'), replace(cell[2:-3], '""', '"'), cell[:-2]), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),')
        ] END AS cells
    FROM landing_lines
    WHERE source_table IN (
        'aircrafts', 'airlines', 'airports', 'customers', 'hotel', 'flight_bookings', 'hotel_bookings'
    )
),
typed_columns(source_table, integers, floats, prices, booleans) AS (
    VALUES
        ('aircrafts', ['seats'], [], [], []),
        ('airlines', ['airline_id'], [], [], []),
        ('airports', ['airport_id'], ['latitude', 'longitude'], [], []),
        ('customers', ['customer_id'], [], [], []),
        ('hotel', ['hotel_id'], ['hotel_score'], [], []),
        ('flight_bookings', ['trip_id', 'customer_id', 'airline_id', 'airport_src', 'airport_dst'], [], ['price'], []),
        ('hotel_bookings', ['trip_id', 'customer_id', 'hotel_id'], [], ['price'], ['breakfast_included'])
),
named AS (
    SELECT line.*, CASE WHEN len(line.cells) = len(head.cells) THEN map(head.cells, line.cells) END AS cell
    FROM split AS line
    LEFT JOIN (SELECT * FROM split WHERE line_no = 1) AS head USING (file_id, source_table)
)
SELECT
    file_id, source_table, line_no, file_date, cell,
    line_no <> 1 AND cell IS NOT NULL
        AND len([c FOR c IN integers IF NOT regexp_full_match(cell[c], '[+-]?[0-9]+(\.0)?')]) = 0
        AND len([c FOR c IN integers IF cell[c] NOTNULL AND try_cast(cell[c] AS BIGINT) ISNULL]) = 0
        AND len([
            c FOR c IN floats
            IF NOT regexp_full_match(cell[c], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity|-?inf')
        ]) = 0
        AND len([c FOR c IN prices IF NOT regexp_full_match(cell[c], '[+-]?(\d+\.?\d*|\.\d+)')]) = 0
        AND len([c FOR c IN prices IF cell[c] NOTNULL AND try_cast(cell[c] AS DECIMAL(18, 2)) ISNULL]) = 0
        AND len([c FOR c IN booleans IF cell[c] NOT IN ('True', 'False')]) = 0 AS accepted
FROM named JOIN typed_columns USING (source_table)
