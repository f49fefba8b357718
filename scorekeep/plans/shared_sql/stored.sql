stored AS (
    SELECT 'current' AS track, 1 AS hours, 1 AS lineup, * FROM current_model_eval
    UNION ALL
    SELECT 'challenge', 6, 5, * FROM challenge_model_eval
)
