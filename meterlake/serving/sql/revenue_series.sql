SELECT pickup_date::TIMESTAMP AS pickup_date, total_revenue FROM published_mart ORDER BY pickup_date
