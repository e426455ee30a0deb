SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS total_rows,
       count(*) FILTER (NOT is_valid_trip) AS invalid_rows,
       100 * invalid_rows / total_rows AS invalid_rate,
       invalid_rows >= 3 AND 10 * invalid_rows > total_rows AS alert
FROM silver
GROUP BY pickup_hour
