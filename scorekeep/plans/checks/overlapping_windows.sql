WITH $stored,
windows AS (SELECT * FROM stored WHERE test_set_from < test_set_to)
SELECT track, a.id AS id_a, b.id AS id_b, suite_id, type,
    greatest(a.test_set_from, b.test_set_from) AS overlap_from,
    least(a.test_set_to, b.test_set_to) AS overlap_to
FROM windows AS a JOIN windows AS b USING (track, suite_id, type)
WHERE a.id < b.id AND overlap_from < overlap_to
    AND (a.test_set_from <> b.test_set_from OR a.test_set_to <> b.test_set_to)
