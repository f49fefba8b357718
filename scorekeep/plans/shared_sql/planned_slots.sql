grids AS (
    SELECT *, unnest(['current', 'challenge']) AS track, unnest([1, 6]) AS step FROM eval_suites
),
periods AS (SELECT *, unnest(range(greatest(num_periods, 0))) AS period FROM grids),
planned_slots AS (
    SELECT track, suite_id, unnest(['EXTRACT', 'MATCH', 'COMPARE', 'SUMMARY']) AS type,
        start_time + to_hours(period * step) AS test_set_from,
        start_time + to_hours((period + 1) * step) AS test_set_to
    FROM periods
)
