SELECT count(*) AS total_rows,
       count(*) FILTER (is_valid_trip) AS valid_rows,
       total_rows - valid_rows AS invalid_rows,
       coalesce((20000 * invalid_rows + total_rows) // nullif(2 * total_rows, 0) / 100, 0)
           AS invalid_rate
FROM silver
