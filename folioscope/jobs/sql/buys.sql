-- uses: clean_fund_trades
SELECT * FROM clean_fund_trades WHERE business_code IN ('120', '122') AND app_amt > 1 AND occur_date IS NOT NULL
