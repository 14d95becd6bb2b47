WITH counts(table_name, column_name, present, non_null) AS (
    SELECT 'customer_info', 'cust_no', true, count(cust_no) FROM customer_info
    UNION ALL SELECT 'customer_info', 'open_date', true, count(open_date) FROM customer_info
    UNION ALL SELECT 'customer_info', 'gender', false, 0
    UNION ALL SELECT 'account_assets', 'cust_no', true, count(cust_no) FROM account_assets
    UNION ALL SELECT 'account_assets', 'asset_jz', true, count(asset_jz) FROM account_assets
    UNION ALL SELECT 'security_pnl', 'cust_no', true, count(cust_no) FROM security_pnl
    UNION ALL SELECT 'security_pnl', 'd_profit', true, count(d_profit) FROM security_pnl
    UNION ALL SELECT 'security_pnl', 'd_profit_rate', false, 0
    UNION ALL SELECT 'stock_holdings', 'sec_code', true, count(sec_code) FROM stock_holdings
    UNION ALL SELECT 'stock_holdings', 'stock_balance', true, count(stock_balance) FROM stock_holdings
    UNION ALL SELECT 'fund_holdings', 'fund_code', true, count(fund_code) FROM fund_holdings
    UNION ALL SELECT 'fund_holdings', 'stock_asset', true, count(stock_asset) FROM fund_holdings
    UNION ALL SELECT 'fund_trades', 'business_code', true, count(business_code) FROM fund_trades
    UNION ALL SELECT 'fund_trades', 'app_amt', true, count(app_amt) FROM fund_trades
    UNION ALL SELECT 'bank_transfers', 'occur_bal', true, count(occur_bal) FROM bank_transfers
    UNION ALL SELECT 'app_clicks', 'event_time', true, count(event_time) FROM app_clicks
    UNION ALL SELECT 'instrument_tags', 'weight', true, count(weight) FROM instrument_tags
    UNION ALL SELECT 'index_returns', 'chg_1y', true, count(chg_1y) FROM index_returns
)
SELECT *, present AND non_null > 0 AS ok FROM counts
