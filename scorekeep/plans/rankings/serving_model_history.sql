WITH $evals,
hourly AS (
    SELECT * FROM evals
    WHERE track = 'current' AND type IS NOT NULL AND test_set_from IS NOT NULL
        AND win_model IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY suite_id, type, test_set_from)
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY suite_id, type ORDER BY test_set_from)
        - row_number() OVER (PARTITION BY suite_id, type, win_model ORDER BY test_set_from)
            AS island
    FROM hourly
),
terms AS (
    SELECT suite_id, type, win_model, min(test_set_from) AS valid_from, count(*) AS evaluations
    FROM islands
    GROUP BY suite_id, type, win_model, island
)
SELECT suite_id, type, valid_from, lead(valid_from) OVER history AS valid_to,
    win_model AS model_name, lag(win_model) OVER history AS previous_model, evaluations
FROM terms
WINDOW history AS (PARTITION BY suite_id, type ORDER BY valid_from)
