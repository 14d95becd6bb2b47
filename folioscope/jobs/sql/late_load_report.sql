WITH facts(table_name, etl_dt, copy_no, business_date) AS (
    SELECT 'account_assets', etl_dt, row_number() OVER (PARTITION BY account_assets), occur_date FROM account_assets
    UNION ALL
    SELECT 'security_pnl', etl_dt, row_number() OVER (PARTITION BY security_pnl),
        CASE WHEN occur_date BETWEEN 10000000 AND 99999999 THEN try_strptime(occur_date::VARCHAR, '%Y%m%d')::DATE END
    FROM security_pnl
    UNION ALL
    SELECT 'stock_holdings', etl_dt, row_number() OVER (PARTITION BY stock_holdings), occur_date FROM stock_holdings
    UNION ALL
    SELECT 'fund_holdings', etl_dt, row_number() OVER (PARTITION BY fund_holdings), occur_date FROM fund_holdings
    UNION ALL
    SELECT 'fund_trades', etl_dt, row_number() OVER (PARTITION BY fund_trades), occur_date FROM fund_trades
    UNION ALL
    SELECT 'bank_transfers', etl_dt, row_number() OVER (PARTITION BY bank_transfers),
        CASE WHEN request_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(request_date::VARCHAR, '%Y%m%d')::DATE END
    FROM bank_transfers
)
SELECT table_name, etl_dt, count(*) AS row_count, count(*) - count(business_date) AS undated,
    count(*) FILTER (etl_dt > business_date) AS late, max(etl_dt - business_date)::INTEGER AS max_lag_days,
    count(*) FILTER (copy_no > 1) AS repeated
FROM facts
GROUP BY table_name, etl_dt
