SELECT row_number() OVER (ORDER BY pickup_date DESC)::INT AS position, *
FROM published_mart
ORDER BY position
