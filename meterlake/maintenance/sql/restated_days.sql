SELECT pickup_date,
       CASE WHEN a.edition IS NULL THEN 'added'
            WHEN b.edition IS NULL THEN 'removed'
            WHEN a.total_trips <> b.total_trips THEN 'restated'
            WHEN a.total_revenue <> b.total_revenue THEN 'restated'
            ELSE 'unchanged' END AS status,
       a.total_trips AS old_trips, b.total_trips AS new_trips,
       a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
FROM (SELECT * FROM daily_marts WHERE edition = 'yellow') a
FULL JOIN (SELECT * FROM daily_marts WHERE edition = 'reissued') b USING (pickup_date)
