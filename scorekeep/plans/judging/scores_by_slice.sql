WITH $counted,
sliced AS (
    SELECT model_name, item_id, score,
        coalesce(
            translate(lang, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'unknown'
        ) AS lang,
        coalesce(channel, 'unknown') AS channel
    FROM counted LEFT JOIN test_items USING (item_id)
)
SELECT model_name, lang, channel, count(*) AS scores, count(DISTINCT item_id) AS items,
    avg(score) AS mean_score, avg((score < 3)::INT) AS low_share
FROM sliced
GROUP BY model_name, CUBE (lang, channel)
