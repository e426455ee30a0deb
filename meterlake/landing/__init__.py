"""Pre-ingestion checks on the landing zone: file inventory, missing files and schema drift."""
