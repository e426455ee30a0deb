WITH runs(run, month, action) AS (
    VALUES (1, '01', 'loaded'), (1, '02', 'loaded'),
           (2, '01', 'skipped'), (2, '02', 'skipped'), (2, '03', 'loaded'),
           (3, '01', 'skipped'), (3, '02', 'skipped'), (3, '03', 'skipped')
)
SELECT run, month, action, if(action = 'loaded', count(year), 0) AS rows_added,
       count(year) AS rows_stored, count(airport_fee) AS airport_fee_rows,
       count(cbd_fee) AS cbd_fee_rows
FROM runs LEFT JOIN bronze USING (month)
GROUP BY run, month, action
