-- uses: clean_fund_trades
WITH known AS (SELECT * FROM clean_fund_trades WHERE occur_date <= $as_of AND etl_dt <= $as_of)
SELECT uid, count(*) AS times
FROM known
WHERE business_code = '120' AND app_amt > 10 AND uid NOT IN (SELECT uid FROM known WHERE business_code = '122')
GROUP BY uid
