-- uses: period_return, max_drawdown
SELECT $as_of AS init_date, uid, profit_ratio, max_retracement FROM period_return JOIN max_drawdown USING (uid)
