WITH $entries,
weighted AS (
    SELECT *, test_set_from::DATE AS eval_date, test_set_size AS weight,
        sum(test_set_size * avg) OVER pool / sum(test_set_size) OVER pool AS pooled_avg
    FROM usable
    WHERE min IS NOT NULL AND max IS NOT NULL AND std IS NOT NULL AND type IS NOT NULL
        AND test_set_from IS NOT NULL AND test_set_size > 0
    WINDOW pool AS (PARTITION BY track, test_set_from::DATE, type, model_name)
),
pooled AS (
    SELECT track, eval_date, type, model_name, count(*) AS entries, sum(weight)::BIGINT AS items,
        any_value(pooled_avg) AS pooled_avg, min(min) AS pooled_min, max(max) AS pooled_max,
        sqrt(sum(weight * (std ^ 2 + (avg - weighted.pooled_avg) ^ 2)) / sum(weight)) AS pooled_std
    FROM weighted
    GROUP BY track, eval_date, type, model_name
)
SELECT * REPLACE (CASE WHEN pooled_std < 1e-6 THEN 0 ELSE pooled_std END AS pooled_std) FROM pooled
