-- uses: accumulate_scores
SELECT *, score BETWEEN 0 AND epoch($as_of - 30) AS evicted FROM accumulate_scores WHERE starts_with(cache_key, 'seen:')
