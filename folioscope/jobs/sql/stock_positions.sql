-- uses: clean_stock_holdings
WITH held AS (
    SELECT uid, sec_code, $as_of - max(occur_date) AS age
    FROM clean_stock_holdings
    WHERE sec_code IS NOT NULL AND sec_type IN ('66', '67')
        AND occur_date BETWEEN $as_of - 100 AND $as_of AND etl_dt BETWEEN $as_of - 100 AND $as_of
    GROUP BY uid, sec_code
), today AS (
    SELECT uid, sec_code, sum(stock_asset) AS value
    FROM clean_stock_holdings
    WHERE occur_date = $as_of AND etl_dt = $as_of
    GROUP BY uid, sec_code
)
SELECT uid, sec_code AS stock_code, age, coalesce(value, 0) AS value FROM held LEFT JOIN today USING (uid, sec_code)
