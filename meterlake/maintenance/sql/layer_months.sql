SELECT layer, month, count(*) AS row_count, coalesce(sum(total_amount), 0) AS amount,
       max(pickup_datetime) AS last_pickup
FROM (
    SELECT layer, month, total_amount, pickup_datetime
    FROM silver, (VALUES ('bronze'), ('silver')) layers(layer)
    UNION ALL
    SELECT 'mart', strftime(pickup_date, '%m'), total_revenue, pickup_date::TIMESTAMP
    FROM published_mart
)
GROUP BY layer, month
