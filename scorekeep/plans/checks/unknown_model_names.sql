WITH $entries,
uses AS (
    SELECT suite_id, model_name AS name, true AS in_entry FROM entries
    UNION ALL
    SELECT suite_id, win_model, false FROM evals
),
strangers AS (
    SELECT name, count(*) FILTER (in_entry) AS entry_uses,
        count(*) FILTER (NOT in_entry) AS winner_uses, count(DISTINCT suite_id) AS suites
    FROM uses
    WHERE name IS NOT NULL AND name NOT IN (SELECT model_name FROM candidate_models)
    GROUP BY name
)
SELECT strangers.*, model_name AS suggested_name
FROM strangers LEFT JOIN candidate_models ON model_name = translate(
    trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ._', 'abcdefghijklmnopqrstuvwxyz--'
)
