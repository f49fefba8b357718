WITH $stored
SELECT track, id, suite_id, type, test_set_from, test_set_size,
    CASE WHEN type IS NULL OR test_set_from IS NULL THEN 0 ELSE count(*) OVER slot - 1 END
        AS removed_rows
FROM stored
WINDOW slot AS (PARTITION BY track, suite_id, type, test_set_from)
QUALIFY type IS NULL OR test_set_from IS NULL OR id = max(id) OVER slot
