-- uses: accumulate_scores
SELECT cache_key, count(*) AS members, sum(score::DECIMAL(28, 4))::DOUBLE AS total_score,
    first(member ORDER BY score DESC, member DESC) AS best_member, max(score) AS best_score
FROM accumulate_scores
GROUP BY cache_key
