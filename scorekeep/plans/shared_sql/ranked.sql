$entries,
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id ORDER BY avg DESC, std NULLS LAST, duration NULLS LAST, entry_no
        ) AS rank
    FROM usable
    WHERE track = 'challenge'
)
