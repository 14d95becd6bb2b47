-- uses: holding_cycle
SELECT * FROM holding_cycle
