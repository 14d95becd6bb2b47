-- uses: accumulate_scores
SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY score DESC, member DESC)::INTEGER AS rank_no,
    rank_no <= 10 AS kept
FROM accumulate_scores
