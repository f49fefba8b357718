WITH $entries
SELECT id, suite_id, test_set_from, type, result::VARCHAR AS eval_json, win_model, avg
FROM evals LEFT JOIN (SELECT track, id, avg FROM entries WHERE entry_no = 1) USING (track, id)
WHERE track = 'current' AND test_set_from = TIMESTAMP '2025-12-15 00:00:00'
ORDER BY type NULLS FIRST
