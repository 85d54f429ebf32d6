"""Models trained on bookings: fares, package offers, segmentation, recommendations, demand and identity resolution."""
