SELECT * EXCLUDE (edition) FROM daily_marts WHERE edition = 'yellow' ORDER BY pickup_date
