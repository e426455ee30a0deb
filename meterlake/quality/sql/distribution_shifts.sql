WITH measured AS (
    UNPIVOT (SELECT month AS file_month, fare_amount, tip_amount, total_amount, trip_distance
             FROM silver WHERE is_valid_trip)
    ON fare_amount, tip_amount, total_amount, trip_distance
),
comparisons AS (
    SELECT *, unnest(['fare_amount', 'tip_amount', 'total_amount', 'trip_distance']) AS measure
    FROM (VALUES ('02', '01'), ('03', '02')) months(month, previous)
),
curves AS (
    SELECT month, measure,
           count(*) FILTER (file_month = month) OVER whole AS value_count,
           count(*) FILTER (file_month = previous) OVER whole AS previous_count,
           count(*) FILTER (file_month = month) OVER below / nullif(value_count, 0)
           - count(*) FILTER (file_month = previous) OVER below / nullif(previous_count, 0) AS gap
    FROM comparisons
    LEFT JOIN measured ON name = measure AND file_month IN (month, previous) AND isfinite(value)
    WINDOW whole AS (PARTITION BY month, measure),
           below AS (PARTITION BY month, measure ORDER BY value)
)
SELECT month, measure, value_count, previous_count, max(abs(gap)) AS max_gap
FROM curves
GROUP BY ALL
