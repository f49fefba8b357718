WITH $stored,
neighbours AS (
    SELECT track, suite_id, hours * 3600000000 AS step,
        lag(test_set_from) OVER (PARTITION BY track, suite_id ORDER BY test_set_from)
            AS previous_from,
        test_set_from AS next_from,
        epoch_us(next_from) - epoch_us(previous_from) AS gap
    FROM (SELECT DISTINCT track, suite_id, hours, test_set_from FROM stored)
    WHERE test_set_from IS NOT NULL
)
SELECT track, suite_id, previous_from, next_from, gap / 1e6 AS gap_seconds,
    CASE WHEN gap % step = 0 THEN 'outage' ELSE 'off_grid' END AS kind,
    gap // step - (gap % step = 0)::INT AS missed_periods
FROM neighbours
WHERE gap <> step
