-- Two columns: the default run time on the clock of Jakarta.
TIMESTAMP '2025-02-02 03:00:00' AS created_at, TIMESTAMP '2025-02-02 03:00:00' AS updated_at
