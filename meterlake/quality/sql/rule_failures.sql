WITH rules AS (
    SELECT month, unnest([
        'pickup_present', 'dropoff_present', 'dropoff_after_pickup', 'distance_non_negative',
        'fare_non_negative', 'total_non_negative', 'passengers_non_negative',
        'pickup_location_present', 'dropoff_location_present'
    ]) AS rule
    FROM (VALUES ('01'), ('02'), ('03')) months(month)
)
SELECT month, rule, count(failed) AS failed_rows,
       count(*) FILTER (len(failed) = 1) AS only_failure_rows
FROM rules
LEFT JOIN (SELECT month, failed, unnest(failed) AS rule FROM rule_outcomes) USING (month, rule)
GROUP BY month, rule
