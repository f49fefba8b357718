WITH $evals,
outcomes AS (
    SELECT track, suite_id,
        NOT has_null AND result IS NOT NULL AS not_null,
        test_set_to = test_set_from + to_hours(hours) AS window_length,
        created_at = test_set_to + INTERVAL 30 MINUTE AS created_delay,
        (test_set_from < test_set_to)::INT + (test_set_to < created_at)::INT = 2 AS time_order,
        test_set_size BETWEEN 5000 AND 30000 AS size_range,
        type IN ('EXTRACT', 'MATCH', 'COMPARE', 'SUMMARY') AS known_type,
        eval_model = '[''orvane-4-2'', ''tessik-7-1'', ''dovrin-2-6'']' AS judge_list
    FROM evals
)
SELECT track, suite_id, rule, count(passed) AS checked_rows,
    count(*) FILTER (NOT passed) AS violations
FROM outcomes UNPIVOT INCLUDE NULLS (passed FOR rule IN (
    not_null, window_length, created_delay, time_order, size_range, known_type, judge_list
))
GROUP BY ALL
