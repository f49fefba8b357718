WITH $entries,
hourly AS (
    SELECT id, suite_id, type, test_set_from, avg AS score, round(avg * 1e12)::HUGEINT AS units
    FROM entries
    WHERE track = 'current' AND entry_no = 1 AND avg BETWEEN 1 AND 5 AND type IS NOT NULL
        AND test_set_from IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY suite_id, type, test_set_from)
),
baselines AS (
    SELECT own.id, suite_id, type, own.test_set_from, own.score, count(*) AS n,
        avg(past.score) AS baseline_avg, stddev_samp(past.score) AS baseline_std,
        sum(past.units - own.units) AS gap,
        sum((past.units - own.units) * (past.units - own.units)) AS squares
    FROM hourly AS own JOIN hourly AS past USING (suite_id, type)
    WHERE past.test_set_from < own.test_set_from
        AND past.test_set_from >= own.test_set_from - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT id, suite_id, type, test_set_from, score, n AS baseline_rows, baseline_avg, baseline_std
FROM baselines
WHERE n >= 12 AND gap > 0 AND gap * gap * (n - 1) > 9 * n * (n * squares - gap * gap)
