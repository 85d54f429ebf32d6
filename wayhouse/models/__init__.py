"""Star schema models: staging views, dimensions and facts, implemented as DataFrame transformations."""
