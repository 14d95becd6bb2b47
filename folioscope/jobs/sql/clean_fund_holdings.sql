SELECT nullif(trim(cust_no, ' '), '') AS uid, trim(fund_code, ' ') AS fund_code, occur_date, etl_dt, stock_balance,
    stock_asset
FROM fund_holdings
WHERE uid IS NOT NULL AND trim(fund_code, ' ') NOT IN ('', '863001')
