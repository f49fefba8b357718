WITH $final_scores,
peers AS (
    SELECT own.score_id, own.judge_name, model_name, own.score, avg(other.score) AS peer
    FROM final_scores AS own
    JOIN final_scores AS other USING (track, type, item_id, item_time, model_name)
    WHERE own.judge_name <> other.judge_name
    GROUP BY ALL
)
SELECT judge_name, coalesce(model.family, 'unknown') AS model_family,
    coalesce(bool_or(model.family = judge.family), false) AS own_family, count(*) AS answers,
    avg(score) AS judge_mean, avg(peer) AS peer_mean, judge_mean - peer_mean AS bias
FROM peers
LEFT JOIN candidate_models AS model ON model.model_name = peers.model_name
LEFT JOIN candidate_models AS judge ON judge.model_name = peers.judge_name
GROUP BY judge_name, model_family
