-- uses: clean_fund_holdings
WITH positions AS (
    SELECT uid, fund_code, $as_of - max(occur_date) AS age,
        coalesce(sum(stock_asset) FILTER (occur_date = $as_of AND etl_dt = $as_of), 0) AS value
    FROM clean_fund_holdings
    WHERE occur_date BETWEEN $as_of - 100 AND $as_of AND etl_dt BETWEEN $as_of - 100 AND $as_of
    GROUP BY uid, fund_code
)
SELECT uid, fund_code, age, coalesce(value / nullif(total, 0), 0) AS share
FROM positions JOIN (SELECT uid, sum(value) AS total FROM positions GROUP BY uid) USING (uid)
