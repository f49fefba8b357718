WITH duties AS (
    SELECT DISTINCT track, item_id, item_time, model_name,
        unnest((SELECT list(model_name) FROM candidate_models WHERE is_judge)) AS judge_name
    FROM judge_scores
)
SELECT track, item_id, item_time, model_name, judge_name, count(DISTINCT score_id) AS attempts,
    max(scored_at) AS last_attempt_at
FROM duties LEFT JOIN judge_scores USING (track, item_id, item_time, model_name, judge_name)
GROUP BY ALL
HAVING count(*) FILTER (score BETWEEN 1 AND 5) = 0
