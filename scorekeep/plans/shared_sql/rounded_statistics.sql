count(*) AS scores,
((2 * sum(points) + count(*)) // (2 * count(*))) / 100 AS avg,
min(points) / 100 AS min,
max(points) / 100 AS max,
(
    (floor(sqrt(4 * (count(*) * sum(points * points) - sum(points) * sum(points))))::HUGEINT
        + count(*)) // (2 * count(*))
) / 100 AS std,
max(duration_sec) AS task_duration_sec
