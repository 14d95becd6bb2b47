-- uses: customer_factor_table
SELECT uid, 'wealth_interest' AS algorithm_name, '1.0' AS algorithm_version,
    ln(1 + greatest(coalesce(net_asset, 0), 0)) * (1 + least(coalesce(fund_views, 0), 10) / 10)
        / (1 + coalesce(drawdown_1y, 0) / 100) AS score,
    CASE WHEN coalesce(grade, '') NOT IN ('C3', 'C4', 'C5') THEN 'review'
        WHEN fund_views > 0 THEN 'contact'
        ELSE 'wait'
    END AS advice
FROM customer_factor_table
