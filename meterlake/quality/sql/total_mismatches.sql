WITH itemized AS (
    SELECT month, VendorID,
           [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee, -cbd_fee] AS amounts,
           CASE WHEN total_amount IS NOT NULL AND list_bool_and([isfinite(x) FOR x IN amounts])
                THEN list_sum([round(TRY_CAST(x AS DECIMAL(27, 9)) * 100)::BIGINT FOR x IN amounts])
           END AS gap
    FROM silver
)
SELECT month, VendorID::BIGINT AS vendor_id, count(*) AS row_count, count(gap) AS checked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM itemized
GROUP BY month, VendorID
