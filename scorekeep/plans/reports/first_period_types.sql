WITH $stored
SELECT track, suite_id,
    (row_number() OVER (
        PARTITION BY track, suite_id ORDER BY test_set_from NULLS FIRST, type NULLS FIRST
    ))::INT AS row_no,
    test_set_from, type
FROM stored
QUALIFY row_no <= 20
