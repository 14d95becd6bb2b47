-- uses: clean_stock_holdings
WITH snapshots AS (
    SELECT uid, sec_code, occur_date, sum(stock_balance) AS balance, sum(cost_amount) AS cost
    FROM clean_stock_holdings
    WHERE occur_date <= $as_of AND etl_dt <= $as_of AND sec_code IS NOT NULL
    GROUP BY uid, sec_code, occur_date
), ends AS (
    SELECT this.*
    FROM snapshots AS this
    ASOF LEFT JOIN snapshots AS later
        ON this.uid = later.uid AND this.sec_code = later.sec_code AND this.occur_date < later.occur_date
    WHERE this.occur_date >= $as_of - INTERVAL 1 YEAR AND this.occur_date < $as_of
        AND later.balance IS DISTINCT FROM this.balance
), starts AS (
    SELECT uid, sec_code, balance, cost, min(occur_date) AS bdate FROM snapshots GROUP BY uid, sec_code, balance, cost
)
SELECT uid, sec_code, bdate, occur_date AS edate, (occur_date - bdate)::INTEGER AS holdday
FROM ends JOIN starts USING (uid, sec_code, balance, cost)
WHERE bdate < occur_date
