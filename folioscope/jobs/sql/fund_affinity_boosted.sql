-- uses: fund_shares
SELECT uid, fund_code, 3 * (1 + share) * (1 - age / 100) AS score FROM fund_shares
