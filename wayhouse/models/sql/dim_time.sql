SELECT
    (h * 100 + m)::INT AS time_id,
    make_time(h, m, 0)::VARCHAR AS time_actual,
    h::INT AS "hour",
    m::INT AS "minute",
    if(h BETWEEN 6 AND 17, 'Day', 'Night') AS day_night
FROM range(24) AS hours(h), range(60) AS minutes(m)
