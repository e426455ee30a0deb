SELECT unnest(['landing', 'bronze', 'silver']) AS item, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS amount
FROM silver
UNION ALL
SELECT 'invalid', count(*), coalesce(sum(total_amount), 0) FROM silver WHERE NOT is_valid_trip
UNION ALL
SELECT 'other_year', count(*), coalesce(sum(total_amount), 0)
FROM silver
WHERE is_valid_trip AND year(pickup_date) <> 2023
UNION ALL
SELECT 'mart', coalesce(sum(total_trips), 0)::BIGINT, coalesce(sum(total_revenue), 0)
FROM published_mart
