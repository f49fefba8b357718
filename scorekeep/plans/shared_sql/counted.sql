windowed AS (
    SELECT DISTINCT *,
        to_hours(CASE WHEN track = 'challenge' THEN 6 ELSE 1 END) AS width,
        time_bucket(width, item_time) AS test_set_from,
        test_set_from + width + INTERVAL 30 MINUTE AS created_at
    FROM judge_scores
),
counted AS (
    SELECT *, (score::DECIMAL(9, 2) * 100)::HUGEINT AS points
    FROM windowed
    WHERE score BETWEEN 1 AND 5
)
