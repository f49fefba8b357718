WITH $entries,
scored AS (
    SELECT track, id, suite_id, type, test_set_from, test_set_to, max(avg) AS score
    FROM usable
    WHERE type IS NOT NULL AND test_set_from IS NOT NULL AND test_set_to IS NOT NULL
    GROUP BY ALL
)
SELECT contest.id AS challenge_id, contest.suite_id, contest.type, contest.score AS best_avg,
    count(served.id) AS current_rows, avg(served.score) AS current_avg,
    count(*) FILTER (served.score < contest.score) AS beaten_rows
FROM (FROM scored WHERE track = 'challenge') AS contest
LEFT JOIN (FROM scored WHERE track = 'current') AS served
    ON served.suite_id = contest.suite_id AND served.type = contest.type
    AND served.test_set_from >= contest.test_set_from AND served.test_set_from < contest.test_set_to
GROUP BY ALL
