SELECT * RENAME (edition AS service_type)
FROM daily_marts
WHERE edition IN ('yellow', 'green') AND year(pickup_date) = 2023
