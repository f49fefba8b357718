WITH $leaders,
lineups AS (
    SELECT track, id,
        count(model_name) = count(DISTINCT model_name) AS all_differ,
        count(model_name) = count(family) AS all_known
    FROM entries LEFT JOIN candidate_models USING (model_name)
    GROUP BY ALL
),
row_outcomes AS (
    SELECT track, suite_id,
        coalesce(len(elements), 0) = lineup AS entry_count,
        coalesce(all_known, true)
            AND (win_model IS NULL OR win_model IN (SELECT model_name FROM candidate_models))
            AS known_models,
        coalesce(all_differ, true) AS distinct_models,
        coalesce(win_model = leader, false) AS winner
    FROM evals LEFT JOIN lineups USING (track, id) LEFT JOIN leaders USING (track, id)
    WHERE result IS NOT NULL
),
entry_outcomes AS (
    SELECT track, suite_id,
        (1 <= min)::INT + (min < avg)::INT + (avg < max)::INT + (max <= 5)::INT = 4 AS strict_order,
        (1 <= min)::INT + (min <= avg)::INT + (avg <= max)::INT + (max <= 5)::INT = 4
            AS loose_order,
        duration BETWEEN 10 AND 300 AS duration_range,
        std BETWEEN 0.2 AND 0.8 AS std_range
    FROM entries
),
outcomes AS (
    SELECT track, suite_id FROM stored
    UNION ALL BY NAME FROM row_outcomes
    UNION ALL BY NAME FROM entry_outcomes
)
SELECT track, suite_id, rule, count(passed) AS checked_rows,
    count(*) FILTER (NOT passed) AS violations
FROM outcomes UNPIVOT INCLUDE NULLS (passed FOR rule IN (
    entry_count, known_models, distinct_models, winner,
    strict_order, loose_order, duration_range, std_range
))
GROUP BY ALL
