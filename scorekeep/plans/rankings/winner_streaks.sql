WITH $entries,
newest AS (
    SELECT track, max(id) AS id
    FROM stored
    WHERE track = 'challenge' AND type IS NOT NULL AND test_set_from IS NOT NULL
    GROUP BY track, suite_id, type, test_set_from
),
outcomes AS (
    SELECT DISTINCT suite_id, type, model_name, test_set_from,
        coalesce(model_name = win_model, false) AS won
    FROM entries JOIN newest USING (track, id)
    WHERE model_name IS NOT NULL
),
losses AS (
    SELECT *,
        count(*) FILTER (NOT won) OVER (career ORDER BY test_set_from) AS losses_so_far,
        count(*) FILTER (NOT won) OVER career AS all_losses
    FROM outcomes
    WINDOW career AS (PARTITION BY suite_id, type, model_name)
)
SELECT suite_id, type, model_name, min(test_set_from) AS first_from,
    max(test_set_from) AS last_from, count(*) AS wins, losses_so_far = all_losses AS ongoing
FROM losses
WHERE won
GROUP BY suite_id, type, model_name, losses_so_far, all_losses
HAVING wins >= 3
