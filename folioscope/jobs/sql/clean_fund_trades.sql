SELECT nullif(trim(cust_no, ' '), '') AS uid, trim(fund_code, ' ') AS fund_code,
    nullif(trim(business_code, ' '), '') AS business_code, occur_date, etl_dt, app_amt, cfm_amt
FROM fund_trades
WHERE uid IS NOT NULL AND trim(fund_code, ' ') NOT IN ('', '863001')
