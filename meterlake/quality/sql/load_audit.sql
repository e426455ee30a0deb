SELECT year, month, count(*) AS row_count, 1::BIGINT AS batches, 0::BIGINT AS rows_without_lineage
FROM bronze
GROUP BY year, month
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT month), 0 FROM bronze
ORDER BY year, month
