-- uses: stock_activity, untouched = stock_activity @ 2020-08-28
SELECT DATE '2020-08-28' AS init_date, * FROM untouched
UNION ALL
SELECT $as_of, * FROM stock_activity
