-- uses: clean_fund_trades
SELECT DISTINCT uid
FROM clean_fund_trades
WHERE business_code IN ('124', '142') AND occur_date BETWEEN $as_of - 14 AND $as_of
    AND etl_dt BETWEEN $as_of - 14 AND $as_of
