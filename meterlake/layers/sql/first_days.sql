SELECT * FROM published_mart ORDER BY pickup_date LIMIT 10
