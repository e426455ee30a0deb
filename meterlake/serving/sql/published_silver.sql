SELECT run, reader, month, count(*) AS row_count, count(*) FILTER (is_valid_trip) AS valid_rows,
       coalesce(sum(total_amount), 0) AS amount
FROM (
    SELECT 1 AS run, month, is_valid_trip, total_amount FROM silver WHERE month < '03'
    UNION ALL SELECT 2, month, is_valid_trip, total_amount FROM silver
    UNION ALL SELECT 3, month, is_valid_trip, total_amount FROM reissued_silver
), (VALUES ('name'), ('location')) readers(reader)
GROUP BY run, reader, month
