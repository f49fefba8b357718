WITH $final_scores
SELECT type, a.judge_name AS judge_a, b.judge_name AS judge_b, count(*) AS answers,
    avg(a.score) AS mean_a, avg(b.score) AS mean_b, avg(abs(a.score - b.score)) AS mean_abs_gap,
    avg((abs(a.score - b.score) <= 0.5)::INT) AS close_share,
    CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        THEN corr(a.score, b.score) END AS correlation
FROM final_scores AS a JOIN final_scores AS b USING (track, type, item_id, item_time, model_name)
WHERE a.judge_name < b.judge_name
GROUP BY ALL
