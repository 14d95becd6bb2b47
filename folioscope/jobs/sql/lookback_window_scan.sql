-- uses: clean_fund_trades
WITH windows(window_name, first_day) AS (
    VALUES ('14D', $as_of - INTERVAL 14 DAY), ('3M', $as_of - INTERVAL 3 MONTH), ('1Y', $as_of - INTERVAL 1 YEAR),
        ('ALL', '-infinity'::TIMESTAMP)
)
SELECT window_name, uid, count(*) AS trades, sum(app_amt)::DOUBLE AS app_amt
FROM clean_fund_trades JOIN windows ON occur_date BETWEEN first_day AND $as_of AND etl_dt BETWEEN first_day AND $as_of
GROUP BY window_name, uid
