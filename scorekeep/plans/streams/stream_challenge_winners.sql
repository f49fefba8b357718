WITH $counted,
entrants AS (
    SELECT suite_id, type, test_set_from, created_at, model_name,
        $rounded_statistics
    FROM counted
    WHERE track = 'challenge' AND scored_at <= created_at
    GROUP BY ALL
)
SELECT suite_id, type, test_set_from, created_at, (sum(scores) OVER test_set)::BIGINT AS scores,
    count(*) OVER test_set AS models, model_name AS win_model, avg AS win_avg, std AS win_std
FROM entrants
WINDOW test_set AS (PARTITION BY suite_id, type, test_set_from)
QUALIFY row_number() OVER (
    test_set ORDER BY avg DESC, std, task_duration_sec NULLS LAST, model_name
) = 1
