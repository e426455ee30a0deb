SELECT VendorID::BIGINT AS vendor_id, pickup_date, count(*) AS total_rows,
       count(*) FILTER (NOT is_valid_trip) AS invalid_rows,
       100 * invalid_rows / total_rows AS invalid_rate,
       100 * sum(invalid_rows) OVER fleet / sum(total_rows) OVER fleet AS fleet_invalid_rate,
       invalid_rows >= 5 AND invalid_rows * sum(total_rows) OVER fleet
                             > 2 * total_rows * sum(invalid_rows) OVER fleet AS flagged
FROM silver
GROUP BY VendorID, pickup_date
WINDOW fleet AS (PARTITION BY pickup_date)
