-- uses: fund_affinity, stock_affinity_portfolio, purchase_activity
WITH RECURSIVE links AS (
    SELECT uid, 'fund ' || fund_code AS instrument FROM fund_affinity
    UNION ALL
    SELECT uid, 'stock ' || stock_code FROM stock_affinity_portfolio
), spread(step, uid, is_subscriber, score) AS (
    SELECT DISTINCT 0, uid, times_120 IS NOT NULL, (times_120 IS NOT NULL)::DOUBLE
    FROM links LEFT JOIN purchase_activity USING (uid)
    UNION ALL
    SELECT step + 1, uid, is_subscriber, is_subscriber::DOUBLE / 2 + avg(interest) / 2
    FROM (SELECT *, avg(score) OVER (PARTITION BY instrument) AS interest FROM spread JOIN links USING (uid))
    WHERE step < 10
    GROUP BY step, uid, is_subscriber
)
SELECT uid, is_subscriber, score FROM spread WHERE step = 10
