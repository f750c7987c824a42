"""Query plans: the panel pipeline stages, named queries and end-to-end jobs."""
