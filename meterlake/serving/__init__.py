"""Serving layer for the published mart: dashboard datasets and a relational database export."""
