"""Data quality reports and tests for the trip data and the lake's layers."""
