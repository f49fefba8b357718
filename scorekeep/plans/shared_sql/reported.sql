last_reports AS (
    SELECT * FROM model_results
    QUALIFY row_number() OVER (
        PARTITION BY track, suite_id, type, test_set_from, pos
        ORDER BY reported_at DESC, result_id DESC
    ) = 1
),
reported AS (
    SELECT track, suite_id, type, test_set_from, pos, test_set_size, model_name, task_duration_sec,
        '[''orvane-4-2'', ''tessik-7-1'', ''dovrin-2-6'']' AS eval_model,
        avg_score::VARCHAR::DECIMAL(18, 2)::DOUBLE AS avg,
        greatest(min_score, 1)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS min,
        least(max_score, 5)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS max,
        std_score::VARCHAR::DECIMAL(18, 2)::DOUBLE AS std
    FROM last_reports
    WHERE isfinite(avg_score) AND isfinite(min_score) AND isfinite(max_score)
        AND isfinite(std_score) AND model_name IS NOT NULL AND test_set_size IS NOT NULL
        AND task_duration_sec IS NOT NULL
)
