"""Medallion layers of the lake: bronze (raw), silver (validated) and gold (daily aggregates)."""
