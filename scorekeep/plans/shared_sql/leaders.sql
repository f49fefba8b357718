$entries,
leaders AS (
    SELECT track, id, model_name AS leader FROM entries WHERE track = 'current' AND entry_no = 1
    UNION ALL
    SELECT track, id, model_name FROM entries WHERE track = 'challenge' AND avg IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY avg DESC, std NULLS LAST, duration NULLS LAST, entry_no
    ) = 1
)
