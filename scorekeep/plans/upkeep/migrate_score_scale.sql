WITH $entries,
old_scale AS (
    SELECT track, id
    FROM (SELECT track, id, unnest([avg, min, max]) AS score FROM entries)
    GROUP BY ALL
    HAVING bool_and(score BETWEEN 0 AND 1) AND bool_or(score < 1)
)
SELECT track, id, entry_no, model_name,
    1 + 4 * avg AS avg, 1 + 4 * min AS min, 1 + 4 * max AS max, 4 * std AS std
FROM entries JOIN old_scale USING (track, id)
