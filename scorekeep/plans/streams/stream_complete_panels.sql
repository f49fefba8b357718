WITH panel AS (SELECT model_name FROM candidate_models WHERE is_judge),
firsts AS (
    SELECT * FROM judge_scores
    WHERE score BETWEEN 1 AND 5 AND scored_at <= item_time + INTERVAL 30 MINUTE
        AND judge_name IN (FROM panel)
    QUALIFY row_number() OVER (
        PARTITION BY track, item_id, item_time, model_name, judge_name ORDER BY scored_at, score_id
    ) = 1
)
SELECT track, item_id, item_time, model_name, avg(score) AS panel_score,
    (max(score) - min(score))::DOUBLE AS spread, max(scored_at) AS completed_at
FROM firsts
GROUP BY ALL
HAVING count(*) = (SELECT count(*) FROM panel)
