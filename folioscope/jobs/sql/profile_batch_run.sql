-- uses: daily_pnl, period_return, max_drawdown, weekly_exposure, holding_cycle
-- uses: stock_activity, customer_segments, risk_tolerance, fund_affinity, stock_affinity
-- uses: tag_affinity, latest_purchases, purchased_fund_types, preferred_fund_types, fund_type_index
-- uses: tag_index, new_fund_propensity, existing_fund_propensity, customer_profile
WITH counts(job, row_count) AS (
    SELECT 'daily_pnl', count(*) FROM daily_pnl
    UNION ALL SELECT 'period_return', count(*) FROM period_return
    UNION ALL SELECT 'max_drawdown', count(*) FROM max_drawdown
    UNION ALL SELECT 'weekly_exposure', count(*) FROM weekly_exposure
    UNION ALL SELECT 'holding_cycle', count(*) FROM holding_cycle
    UNION ALL SELECT 'stock_activity', count(*) FROM stock_activity
    UNION ALL SELECT 'customer_segments', count(*) FROM customer_segments
    UNION ALL SELECT 'risk_tolerance', count(*) FROM risk_tolerance
    UNION ALL SELECT 'fund_affinity', count(*) FROM fund_affinity
    UNION ALL SELECT 'stock_affinity', count(*) FROM stock_affinity
    UNION ALL SELECT 'tag_affinity', count(*) FROM tag_affinity
    UNION ALL SELECT 'latest_purchases', count(*) FROM latest_purchases
    UNION ALL SELECT 'purchased_fund_types', count(*) FROM purchased_fund_types
    UNION ALL SELECT 'preferred_fund_types', count(*) FROM preferred_fund_types
    UNION ALL SELECT 'fund_type_index', count(*) FROM fund_type_index
    UNION ALL SELECT 'tag_index', count(*) FROM tag_index
    UNION ALL SELECT 'new_fund_propensity', count(*) FROM new_fund_propensity
    UNION ALL SELECT 'existing_fund_propensity', count(*) FROM existing_fund_propensity
    UNION ALL SELECT 'customer_profile', count(*) FROM customer_profile
)
SELECT job, $as_of AS init_date, '1' AS status, NULL::VARCHAR AS err_code, row_count FROM counts
