WITH flight_fact AS (${fct_flight_incremental}), hotel_fact AS (${fct_hotel_incremental})
FROM (${fact_test_results})
