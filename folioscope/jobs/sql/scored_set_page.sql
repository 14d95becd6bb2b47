-- uses: accumulate_scores
SELECT * FROM (
    SELECT 'by_score' AS request, cache_key,
        row_number() OVER (PARTITION BY cache_key ORDER BY score DESC, member DESC)::INTEGER AS rank_no,
        member, score, count(*) OVER (PARTITION BY cache_key) AS range_size
    FROM accumulate_scores
    WHERE score BETWEEN -1 AND 20
    UNION ALL
    SELECT 'by_member', cache_key, row_number() OVER (PARTITION BY cache_key ORDER BY member)::INTEGER,
        member, score, count(*) OVER (PARTITION BY cache_key)
    FROM accumulate_scores
    WHERE member >= '09' AND member < '1'
)
WHERE rank_no BETWEEN 3 AND 7
