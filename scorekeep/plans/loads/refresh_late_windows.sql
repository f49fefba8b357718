WITH $counted
SELECT track, suite_id, type, test_set_from, model_name,
    count(*) FILTER (scored_at <= created_at) AS old_count,
    avg(score) FILTER (scored_at <= created_at) AS old_avg,
    count(*) AS new_count,
    avg(score) AS new_avg,
    min(score)::DOUBLE AS new_min,
    max(score)::DOUBLE AS new_max
FROM counted
WHERE track IN ('current', 'challenge')
GROUP BY ALL
HAVING bool_or(scored_at > created_at)
