-- uses: buys
SELECT DISTINCT ON (uid, fund_code) uid, fund_code, app_amt::DOUBLE AS app_amt, cfm_amt::DOUBLE AS cfm_amt, occur_date
FROM buys
WHERE occur_date <= $as_of AND etl_dt <= $as_of
ORDER BY etl_dt DESC, occur_date DESC, buys.app_amt DESC, buys.cfm_amt DESC NULLS LAST
