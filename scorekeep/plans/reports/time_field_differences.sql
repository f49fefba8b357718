WITH $stored
SELECT track, id, suite_id, test_set_from, test_set_to, created_at,
    (floor(epoch(test_set_to)) - floor(epoch(test_set_from))) / 3600 AS hours_diff_set,
    (floor(epoch(created_at)) - floor(epoch(test_set_to))) / 60 AS minutes_diff_created,
    date_sub('hour', test_set_from, test_set_to) AS hour_diff
FROM stored
QUALIFY row_number() OVER (
    PARTITION BY track, suite_id ORDER BY test_set_from NULLS FIRST, id
) <= 10
