SELECT nullif(trim(cust_no, ' '), '') AS uid,
    nullif(trim(sec_code, ' '), '') AS sec_code,
    nullif(trim(sec_type, ' '), '') AS sec_type,
    occur_date, etl_dt, stock_balance, stock_asset, cost_amount
FROM stock_holdings
WHERE uid IS NOT NULL
