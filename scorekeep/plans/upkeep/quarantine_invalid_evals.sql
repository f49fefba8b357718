WITH $entries,
faults AS (
    SELECT track, id, suite_id, 'bad_json' AS fault
    FROM evals WHERE eval_json IS NOT NULL AND result IS NULL
    UNION
    SELECT track, id, suite_id, 'entry_count'
    FROM evals WHERE result IS NOT NULL AND coalesce(len(elements), 0) <> lineup
    UNION
    SELECT track, id, suite_id, 'null_column' FROM evals WHERE has_null
    UNION
    SELECT track, id, suite_id, 'score_order'
    FROM entries WHERE (1 <= min AND min <= avg AND avg <= max AND max <= 5) IS NOT TRUE
    UNION
    SELECT track, id, suite_id, 'time_order'
    FROM evals
    WHERE test_set_from IS NOT NULL AND created_at IS NOT NULL
        AND (test_set_from >= test_set_to OR test_set_to >= created_at)
)
SELECT track, id, suite_id, string_agg(fault, ',' ORDER BY fault) AS faults FROM faults GROUP BY ALL
