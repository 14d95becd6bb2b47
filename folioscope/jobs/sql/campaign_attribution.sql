-- uses: buys
WITH sent AS (
    SELECT DISTINCT delivery_id, task_id, trim(cust_no, ' ') AS uid, trim(fund_code, ' ') AS fund_code, sent_at
    FROM campaign_deliveries
    WHERE trim(cust_no, ' ') <> '' AND trim(fund_code, ' ') <> '' AND etl_dt <= $as_of AND sent_at::DATE <= $as_of
), credited AS (
    SELECT delivery_id, app_amt
    FROM (SELECT *, row_number() OVER () AS buy_no FROM buys WHERE occur_date <= $as_of AND etl_dt <= $as_of)
    JOIN sent USING (uid, fund_code)
    WHERE occur_date - sent_at::DATE BETWEEN 0 AND 7
    QUALIFY row_number() OVER (PARTITION BY buy_no ORDER BY sent_at DESC, delivery_id DESC) = 1
)
SELECT task_id, fund_code, count(DISTINCT delivery_id) AS deliveries, count(DISTINCT uid) AS customers,
    count(app_amt) AS buys, count(DISTINCT uid) FILTER (app_amt IS NOT NULL) AS buyers,
    coalesce(sum(app_amt), 0)::DOUBLE AS app_amt, buyers / customers AS conversion
FROM sent LEFT JOIN credited USING (delivery_id)
GROUP BY task_id, fund_code
