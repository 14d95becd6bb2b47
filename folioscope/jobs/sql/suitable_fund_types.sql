-- uses: risk_tolerance, current_exposure, period_return
WITH ladders(investor, lowest_scores, fund_types) AS (
    VALUES ('heavy, lags', [70, 65, 50, 40, 30, 25], ['100', '108', '101', '102', '104', '105', '106']),
        ('heavy, beats', [70, 60, 50, 30, 20], ['100', '101', '102', '104', '105', '106']),
        ('light, beats', [60, 50, 40, 30, 25], ['100', '101', '102', '104', '105', '106']),
        ('light, lags', [70, 60, 50, 40, 20, 10], ['100', '108', '101', '102', '104', '105', '106']),
        ('no stocks', [60, 50, 45, 30, 25], ['100', '101', '102', '104', '105', '106'])
), benchmark AS (
    SELECT max(chg_1y) FROM index_returns
    WHERE trim(secucode, ' ') = 'IX0001' AND tradedate = $as_of AND init_date = $as_of
), results AS (
    SELECT uid,
        CASE profit_ratio::DECIMAL(30, 4) >= (FROM benchmark) WHEN true THEN 'beats' WHEN false
            THEN 'lags' END AS market
    FROM period_return
), investors AS (
    SELECT uid, score,
        CASE WHEN stock_position >= 50 THEN 'heavy, ' || market
            WHEN stock_position > 0 THEN 'light, ' || market
            WHEN stock_position = 0 THEN 'no stocks'
        END AS investor
    FROM risk_tolerance JOIN current_exposure USING (uid) LEFT JOIN results USING (uid)
    WHERE score IS NOT NULL
)
SELECT uid, 'suitable' AS type,
    fund_types[1 + len([lowest FOR lowest IN lowest_scores IF lowest > score])] AS cust_fundtype
FROM investors LEFT JOIN ladders USING (investor)
