-- uses: clean_stock_holdings
SELECT DISTINCT uid, 1 AS has_trade
FROM clean_stock_holdings
WHERE occur_date BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of AND etl_dt BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of
