"""Column expressions shared by the jobs. All use native Spark functions rather than UDFs."""
