WITH $entries,
names AS (
    SELECT track, id, model_name AS old_name FROM entries
    UNION
    SELECT track, id, win_model FROM evals
)
SELECT names.*, model_name AS new_name
FROM names
JOIN candidate_models ON model_name = translate(
    trim(old_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ._', 'abcdefghijklmnopqrstuvwxyz--'
)
WHERE old_name NOT IN (SELECT model_name FROM candidate_models)
