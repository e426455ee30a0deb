WITH totals AS (
    SELECT round(sum(total_revenue), 2) AS total_revenue, sum(total_trips)::BIGINT AS total_trips,
           avg(avg_fare) AS avg_fare, avg(avg_trip_distance) AS avg_distance,
           floor(sum(round(100 * avg_fare)) / count(*) + 0.5) / 100 AS shown_fare,
           floor(sum(round(100 * avg_trip_distance)) / count(*) + 0.5) / 100 AS shown_distance
    FROM published_mart
    HAVING count(*) > 0
)
SELECT total_revenue, total_trips, avg_fare, avg_distance,
       format('${:,.2f}', total_revenue) AS revenue_text, format('{:,}', total_trips) AS trips_text,
       format('${:.2f}', shown_fare) AS fare_text,
       format('{:.2f} millas', shown_distance) AS distance_text
FROM totals
