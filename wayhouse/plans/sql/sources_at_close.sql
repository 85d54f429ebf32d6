-- Common table expressions that hide the rows loaded after the day in "closing".
aircrafts AS (SELECT * FROM main.aircrafts WHERE loaded_on <= (FROM closing)),
airlines AS (SELECT * FROM main.airlines WHERE loaded_on <= (FROM closing)),
airports AS (SELECT * FROM main.airports WHERE loaded_on <= (FROM closing)),
customers AS (SELECT * FROM main.customers WHERE loaded_on <= (FROM closing)),
hotel AS (SELECT * FROM main.hotel WHERE loaded_on <= (FROM closing)),
flight_bookings AS (SELECT * FROM main.flight_bookings WHERE loaded_on <= (FROM closing)),
hotel_bookings AS (SELECT * FROM main.hotel_bookings WHERE loaded_on <= (FROM closing))
