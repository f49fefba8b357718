WITH $stored,
grids AS (
    SELECT unnest(['current', 'challenge']) AS track, suite_id, num_periods::BIGINT AS n
    FROM eval_suites
),
types AS (
    SELECT track, suite_id, unnest(['EXTRACT', 'MATCH', 'COMPARE', 'SUMMARY']) AS type FROM grids
    UNION
    SELECT track, suite_id, type FROM stored WHERE type IS NOT NULL
),
periods AS (
    SELECT track, suite_id, hours, test_set_from, count(*) AS cnt,
        list(type ORDER BY type) FILTER (type IN ('EXTRACT', 'MATCH', 'COMPARE', 'SUMMARY'))
            AS known,
        lag(test_set_from) OVER (PARTITION BY track, suite_id ORDER BY test_set_from) AS previous
    FROM stored
    WHERE test_set_from IS NOT NULL
    GROUP BY track, suite_id, hours, test_set_from
),
units AS (
    SELECT track, suite_id, 'row_count' AS rule, count(id) = 4 * n AS passed
    FROM grids LEFT JOIN stored USING (track, suite_id) GROUP BY track, suite_id, n
    UNION ALL
    SELECT track, suite_id, 'period_count', count(DISTINCT test_set_from) = n
    FROM grids LEFT JOIN stored USING (track, suite_id) GROUP BY track, suite_id, n
    UNION ALL
    SELECT track, suite_id, 'rows_per_type', count(id) = n
    FROM grids JOIN types USING (track, suite_id) LEFT JOIN stored USING (track, suite_id, type)
    GROUP BY track, suite_id, type, n
    UNION ALL
    SELECT track, suite_id, 'rows_per_period', cnt = 4 FROM periods
    UNION ALL
    SELECT track, suite_id, 'types_per_period',
        known IS NOT DISTINCT FROM ['COMPARE', 'EXTRACT', 'MATCH', 'SUMMARY']
    FROM periods
    UNION ALL
    SELECT track, suite_id, 'period_step', test_set_from = previous + to_hours(hours) FROM periods
),
rules AS (
    SELECT track, suite_id, unnest([
        'row_count', 'period_count', 'rows_per_type', 'rows_per_period', 'types_per_period',
        'period_step'
    ]) AS rule
    FROM grids
)
SELECT track, suite_id, rule, count(passed) AS checked_rows,
    count(*) FILTER (NOT passed) AS violations
FROM rules LEFT JOIN units USING (track, suite_id, rule)
GROUP BY ALL
