-- uses: max_drawdown, customer_segments
SELECT uid, max_retracement, rank() OVER (ORDER BY max_retracement) AS place, count(*) OVER () AS investors
FROM max_drawdown JOIN customer_segments USING (uid)
WHERE is_stock_user = 1 OR is_fund_user = 1
