-- uses: propensity_features
WITH audience AS (
    SELECT * FROM propensity_features
), inputs(uid, factor, text_input, number_input) AS (
    SELECT uid, 'eduscore', education_level, NULL FROM audience
    UNION ALL SELECT uid, 'pfscore', profession, NULL FROM audience
    UNION ALL SELECT uid, 'tagescore', NULL, tradeday FROM audience
    UNION ALL SELECT uid, 'risks', audience.risk_tolerance, NULL FROM audience
    UNION ALL SELECT uid, 'hfscore', NULL, times_122 FROM audience WHERE has_purchases
    UNION ALL SELECT uid, 'amts', NULL, sumamt_122 FROM audience WHERE has_purchases
    UNION ALL SELECT uid, 'nfs', NULL, subscription_times FROM audience WHERE has_subscriptions
    UNION ALL SELECT uid, 'rds', NULL, NULL FROM audience WHERE has_redemption
    UNION ALL SELECT uid, 'ps', NULL, stock_position FROM audience WHERE has_exposure
    UNION ALL SELECT uid, 'assets', NULL, net_asset FROM audience WHERE has_assets
    UNION ALL SELECT uid, 'bnks', NULL, bnk_in FROM audience WHERE has_inflow
    UNION ALL SELECT uid, 'rs', NULL, profit_ratio FROM audience WHERE has_return
    UNION ALL SELECT uid, 'fs', NULL, max_retracement FROM audience WHERE has_drawdown
    UNION ALL SELECT uid, 'hs', NULL, holdday_avg FROM audience WHERE has_cycle
    UNION ALL SELECT uid, 'vts', NULL, vtimes FROM audience WHERE has_clicks
), matches AS (
    SELECT uid, factor, arg_min(points, band_id) AS points
    FROM inputs JOIN score_bands USING (factor)
    WHERE card = 'existing' AND CASE op
        WHEN 'is' THEN text_input = text_value
        WHEN '>=' THEN number_input >= num_value
        WHEN '>' THEN number_input > num_value
        WHEN '=' THEN number_input = num_value
        WHEN 'else' THEN true
    END
    GROUP BY uid, factor
)
SELECT uid, coalesce(sum(points), 0)::DOUBLE AS score,
    max(points::DOUBLE) FILTER (factor = 'eduscore') AS eduscore,
    max(points::DOUBLE) FILTER (factor = 'pfscore') AS pfscore,
    max(points::DOUBLE) FILTER (factor = 'tagescore') AS tagescore,
    max(points::DOUBLE) FILTER (factor = 'risks') AS risks,
    max(points::DOUBLE) FILTER (factor = 'hfscore') AS hfscore,
    max(points::DOUBLE) FILTER (factor = 'amts') AS amts,
    max(points::DOUBLE) FILTER (factor = 'nfs') AS nfs,
    max(points::DOUBLE) FILTER (factor = 'rds') AS rds,
    max(points::DOUBLE) FILTER (factor = 'ps') AS ps,
    max(points::DOUBLE) FILTER (factor = 'assets') AS assets,
    max(points::DOUBLE) FILTER (factor = 'bnks') AS bnks,
    max(points::DOUBLE) FILTER (factor = 'rs') AS rs,
    max(points::DOUBLE) FILTER (factor = 'fs') AS fs,
    max(points::DOUBLE) FILTER (factor = 'hs') AS hs,
    max(points::DOUBLE) FILTER (factor = 'vts') AS vts
FROM (SELECT uid FROM audience) LEFT JOIN matches USING (uid)
GROUP BY uid
