-- uses: individual_flags, clean_fund_trades
WITH fund_users AS (
    SELECT DISTINCT uid, 1 AS fund_flag FROM clean_fund_trades
    WHERE app_amt > 1 AND occur_date < $as_of AND etl_dt < $as_of
)
SELECT uid, coalesce(fund_flag, 0) AS is_fund_user, coalesce(stock_flag, 0) AS is_stock_user,
    coalesce(new_flag, 0) AS is_new_user
FROM individual_flags FULL JOIN fund_users USING (uid)
WHERE is_open OR is_fund_user + is_stock_user + is_new_user > 0
