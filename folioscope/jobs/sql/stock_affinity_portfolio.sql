-- uses: stock_positions
SELECT uid, stock_code, 3 * (1 + coalesce(value / nullif(total, 0), 0)) * (1 - age / 100) AS score
FROM stock_positions JOIN (SELECT uid, sum(value) AS total FROM stock_positions GROUP BY uid) USING (uid)
