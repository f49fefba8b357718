WITH $leaders
SELECT track, id, suite_id, type, test_set_from, win_model AS old_winner, leader AS new_winner
FROM evals LEFT JOIN leaders USING (track, id)
WHERE elements IS NOT NULL AND win_model IS DISTINCT FROM leader
