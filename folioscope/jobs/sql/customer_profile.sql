-- uses: tag_vectors, fund_type_vectors, holding_cycle, new_fund_propensity
SELECT uid, tags_preference_vector, coalesce(score, 0) AS buy_possibility,
    coalesce(holdday_avg / 30, 0) AS hold_stock_cycle, buy_fund_type_vector, user_like_fund_type_vector,
    (score IS NOT NULL)::INTEGER AS is_push
FROM tag_vectors
FULL JOIN fund_type_vectors USING (uid)
FULL JOIN holding_cycle USING (uid)
FULL JOIN (SELECT uid, score FROM new_fund_propensity WHERE score >= 2.5) USING (uid)
