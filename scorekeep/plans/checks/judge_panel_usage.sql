WITH $stored,
parsed AS (
    SELECT track, eval_model,
        CASE WHEN eval_model LIKE '[%]' THEN list_sort(list_distinct([
            trim(piece, ' ''"') FOR piece IN string_split(eval_model[2:-2], ',')
            IF trim(piece, ' ''"') <> ''
        ])) END AS judges
    FROM stored
)
SELECT track,
    CASE WHEN judges IS NOT NULL THEN coalesce(array_to_string(judges, ','), '') END AS panel,
    count(*) AS cnt,
    count(DISTINCT eval_model) AS spellings,
    judges IS NOT DISTINCT FROM (
        SELECT coalesce(list(model_name ORDER BY model_name), [])
        FROM candidate_models
        WHERE is_judge
    ) AS is_standard
FROM parsed
GROUP BY track, judges
