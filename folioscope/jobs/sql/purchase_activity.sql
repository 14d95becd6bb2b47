-- uses: clean_fund_trades
WITH serious AS (
    SELECT * FROM clean_fund_trades WHERE app_amt > 10 AND occur_date <= $as_of AND etl_dt <= $as_of
), recent AS (
    SELECT uid, business_code, count(*) AS times, sum(app_amt)::DOUBLE AS amount
    FROM serious
    WHERE least(occur_date, etl_dt) >= $as_of - INTERVAL 3 MONTH
    GROUP BY uid, business_code
)
SELECT ever.uid, stimes, launch.times AS times_120, launch.amount AS sumamt_120,
    on_sale.times AS times_122, on_sale.amount AS sumamt_122
FROM (SELECT uid, count(*) AS stimes FROM serious WHERE business_code = '122' GROUP BY uid) AS ever
LEFT JOIN recent AS launch ON launch.uid = ever.uid AND launch.business_code = '120'
LEFT JOIN recent AS on_sale ON on_sale.uid = ever.uid AND on_sale.business_code = '122'
