WITH $counted,
challenge AS (SELECT * FROM counted WHERE track = 'challenge'),
trials AS (
    SELECT DISTINCT suite_id, type, test_set_from, unnest([judge_name, NULL]) AS left_out
    FROM challenge
),
models AS (
    SELECT suite_id, type, test_set_from, left_out, model_name,
        $rounded_statistics
    FROM trials JOIN challenge USING (suite_id, type, test_set_from)
    WHERE judge_name IS DISTINCT FROM left_out
    GROUP BY ALL
),
winners AS (
    SELECT * FROM models
    QUALIFY row_number() OVER (
        PARTITION BY suite_id, type, test_set_from, left_out
        ORDER BY avg DESC, std, task_duration_sec NULLS LAST, model_name
    ) = 1
),
overall AS (
    SELECT suite_id, type, test_set_from, model_name AS full_winner
    FROM winners
    WHERE left_out IS NULL
)
SELECT suite_id, type, test_set_from, left_out, full_winner, model_name AS reduced_winner,
    coalesce(model_name <> full_winner, false) AS changed
FROM trials
JOIN overall USING (suite_id, type, test_set_from)
LEFT JOIN winners USING (suite_id, type, test_set_from, left_out)
WHERE left_out IS NOT NULL
