WITH $evals,
declared AS (SELECT * FROM evals WHERE type IS NOT NULL AND win_model IS NOT NULL)
SELECT served.id AS current_id, served.win_model AS serving_model, contest.id AS challenge_id,
    contest.win_model AS known_winner,
    (epoch_us(served.test_set_from) - epoch_us(contest.created_at)) / 60e6 AS age_minutes,
    served.win_model = contest.win_model AS follows_winner
FROM (FROM declared WHERE track = 'current' AND test_set_from IS NOT NULL) AS served
LEFT JOIN (FROM declared WHERE track = 'challenge') AS contest
    ON contest.suite_id = served.suite_id AND contest.type = served.type
    AND contest.created_at <= served.test_set_from
QUALIFY row_number() OVER (
    PARTITION BY served.id ORDER BY contest.created_at DESC, contest.id DESC
) = 1
