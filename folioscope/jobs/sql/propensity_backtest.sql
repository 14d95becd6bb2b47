-- uses: past_scores_with_outcome
SELECT floor(score)::INTEGER AS score_band, count(*) AS customers, count(*) FILTER (bought) AS buyers,
    avg(bought::INTEGER) AS buy_rate,
    avg(bought::INTEGER) / (SELECT nullif(avg(bought::INTEGER), 0) FROM past_scores_with_outcome) AS lift
FROM past_scores_with_outcome
GROUP BY score_band
