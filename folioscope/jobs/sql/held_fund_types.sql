-- uses: clean_fund_holdings, fund_type_codes
SELECT DISTINCT uid, 'hold' AS type, fund_type AS cust_fundtype
FROM clean_fund_holdings JOIN fund_type_codes USING (fund_code)
WHERE etl_dt = $as_of AND stock_balance > 10
