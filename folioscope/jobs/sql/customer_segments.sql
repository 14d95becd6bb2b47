-- uses: individual_flags, clean_fund_holdings
WITH fund_users AS (
    SELECT uid, CASE WHEN max(least(occur_date, etl_dt)) >= $as_of - INTERVAL 6 MONTH THEN 1 ELSE 2 END AS fund_flag
    FROM clean_fund_holdings
    WHERE stock_asset > 10
        AND occur_date BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of
            AND etl_dt BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of
    GROUP BY uid
)
SELECT uid, coalesce(fund_flag, 0) AS is_fund_user, coalesce(stock_flag, 0) AS is_stock_user,
    coalesce(new_flag, 0) AS is_new_user
FROM individual_flags FULL JOIN fund_users USING (uid)
WHERE is_open OR is_fund_user + is_stock_user + is_new_user > 0
