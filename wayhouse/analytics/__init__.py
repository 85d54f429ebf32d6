"""Reports on the latest flight and hotel bookings: revenue, routes, airports, hotels, trips and customers."""
