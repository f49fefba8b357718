WITH $entries,
hourly AS (
    SELECT * FROM entries
    WHERE track = 'current' AND entry_no = 1 AND type IS NOT NULL AND test_set_from IS NOT NULL
        AND win_model IS NOT NULL AND avg BETWEEN 1 AND 5
    QUALIFY id = max(id) OVER (PARTITION BY suite_id, type, test_set_from)
),
neighbours AS (
    SELECT *, lag(win_model) OVER (PARTITION BY suite_id, type ORDER BY test_set_from) AS old_model
    FROM hourly
),
terms AS (
    SELECT *,
        count(*) FILTER (old_model <> win_model)
            OVER (PARTITION BY suite_id, type ORDER BY test_set_from) AS term
    FROM neighbours
)
SELECT s.suite_id, s.type, s.test_set_from AS switched_at, s.old_model, s.win_model AS new_model,
    count(*) FILTER (h.term < s.term) AS hours_before,
    avg(h.avg) FILTER (h.term < s.term) AS avg_before,
    count(*) FILTER (h.term = s.term) AS hours_after,
    avg(h.avg) FILTER (h.term = s.term) AS avg_after,
    avg_after - avg_before AS gain
FROM terms AS s
JOIN terms AS h
    ON h.suite_id = s.suite_id AND h.type = s.type AND h.term IN (s.term - 1, s.term)
    AND h.test_set_from >= s.test_set_from - INTERVAL 24 HOUR
    AND h.test_set_from < s.test_set_from + INTERVAL 24 HOUR
WHERE s.old_model <> s.win_model
GROUP BY s.suite_id, s.type, s.test_set_from, s.old_model, s.win_model
