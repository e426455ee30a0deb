-- Silver without the lineage that differs from load to load.
SELECT * EXCLUDE (seconds) FROM silver
