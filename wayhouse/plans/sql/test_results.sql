-- The results of the tests listed in "declared" on the values in "cells", given the values in "allowed".
SELECT *, failures = 0 AS passed
FROM (
    SELECT
        model, column_name, test_name,
        coalesce(sum(CASE
            WHEN test_name = 'not_null' AND cell IS NULL THEN n
            WHEN test_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
            WHEN test_name = 'accepted_values' AND cell IS NOT NULL AND permitted IS NULL THEN 1
            WHEN test_name = 'relationships' AND cell IS NOT NULL AND permitted IS NULL THEN n
        END), 0)::BIGINT AS failures
    FROM (SELECT model, column_name, value_list, unnest(tests) AS test_name FROM declared) AS t
    LEFT JOIN (SELECT model, column_name, cell, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
    LEFT JOIN (SELECT DISTINCT * FROM allowed) AS a ON t.value_list = a.value_list AND cell = permitted
    GROUP BY ALL
)
