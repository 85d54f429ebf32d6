-- Names are compared by code point: after their common start, all but one character has to agree.
WITH people AS (
    SELECT customer_id, born, lower(nfc_normalize(trim(customer_first_name, ' '))) AS given,
        lower(nfc_normalize(trim(customer_family_name, ' '))) AS surname
    FROM (${customers_with_birthdates})
    WHERE born <> DATE '1900-01-01' AND given <> '' AND surname <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, (a.given <> b.given)::INT AS name_distance
FROM people AS a JOIN people AS b USING (born, surname)
WHERE a.customer_id < b.customer_id AND list_bool_or([
    left(a.given, n) = left(b.given, n) AND (
        substr(a.given, n + 2) IN (substr(b.given, n + 1), substr(b.given, n + 2))
        OR substr(a.given, n + 1) = substr(b.given, n + 2)
    )
    FOR n IN generate_series(0, length(a.given))
])
