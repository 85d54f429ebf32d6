SELECT
    strftime(d, '%Y%m%d')::INT AS date_id,
    d::DATE AS date_actual,
    isodow(d)::INT AS day_of_week,
    dayname(d) AS day_name,
    week(d)::INT AS week_of_year,
    month(d)::INT AS month_actual,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_name_abbreviated,
    quarter(d)::INT AS quarter_actual,
    year(d)::INT AS year_actual,
    isodow(d) >= 6 AS weekend_indr
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
