SELECT * EXCLUDE (cbd_fee, service_type, year, month, is_reissue),
       count(*) FILTER (NOT is_reissue) AS old_copies, count(*) FILTER (is_reissue) AS new_copies
FROM widened
WHERE month = '02'
GROUP BY ALL
HAVING old_copies <> new_copies
