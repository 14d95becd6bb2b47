-- uses: daily_pnl
SELECT * FROM daily_pnl
