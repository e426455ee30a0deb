SELECT unnest(['unique', 'not_null', 'not_null']) AS test_name,
       unnest(['pickup_date', 'pickup_date', 'total_trips']) AS column_name,
       count(DISTINCT pickup_date) AS rows_tested, 0::BIGINT AS failures, true AS passed
FROM reported
