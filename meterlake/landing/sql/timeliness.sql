SELECT folder, service_type, count(*) AS files, max(period) AS latest_month,
       avg(delay) AS avg_delay_days, max(delay)::INT AS max_delay_days,
       count(*) FILTER (delay > 31) AS late_files, count(*) FILTER (delay <= 0) AS premature_files
FROM (SELECT *, modified_at::DATE - last_day((period || '-01')::DATE) AS delay FROM monthly)
WHERE size_bytes > 1000
GROUP BY folder, service_type
