WITH things AS (SELECT unnest(['customer', 'airline', 'aircraft', 'airport', 'hotel']) AS thing),
declared(model, column_name, tests, value_list) AS (
    SELECT 'dim_' || thing || 's', 'sk_' || thing || '_id', ['not_null', 'unique'], '' FROM things
    UNION ALL
    SELECT 'dim_' || thing || 's', 'nk_' || thing || '_id', ['not_null'], '' FROM things
    UNION ALL
    VALUES
        ('dim_customers', 'customer_first_name', ['not_null'], ''),
        ('dim_customers', 'customer_family_name', ['not_null'], ''),
        ('dim_airlines', 'airline_name', ['not_null'], ''),
        ('dim_airports', 'latitude', ['not_null'], ''),
        ('dim_airports', 'longitude', ['not_null'], ''),
        ('dim_date', 'date_id', ['not_null', 'unique'], ''),
        ('dim_date', 'date_actual', ['not_null', 'unique'], ''),
        ('dim_time', 'time_id', ['not_null', 'unique'], ''),
        ('dim_time', 'time_actual', ['not_null', 'unique'], ''),
        ('dim_time', 'day_night', ['accepted_values'], 'day_night')
),
models AS (
    SELECT 'dim_customers' AS model, * FROM (${dim_customers})
    UNION ALL BY NAME SELECT 'dim_airlines' AS model, * FROM (${dim_airlines})
    UNION ALL BY NAME SELECT 'dim_aircrafts' AS model, * FROM (${dim_aircrafts})
    UNION ALL BY NAME SELECT 'dim_airports' AS model, * FROM (${dim_airports})
    UNION ALL BY NAME SELECT 'dim_hotels' AS model, * FROM (${dim_hotels})
    UNION ALL BY NAME SELECT 'dim_date' AS model, * FROM (${dim_date})
    UNION ALL BY NAME SELECT 'dim_time' AS model, * FROM (${dim_time})
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM models)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
),
allowed(value_list, permitted) AS (VALUES ('day_night', 'Day'), ('day_night', 'Night'))
${test_results}
