-- uses: accumulate_scores
SELECT * FROM accumulate_scores
