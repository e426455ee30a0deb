-- Bronze without the lineage that differs from load to load.
SELECT * FROM bronze
