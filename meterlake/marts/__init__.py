"""Business metrics beyond the daily mart: periods, zones, routes, payments and fleet load."""
