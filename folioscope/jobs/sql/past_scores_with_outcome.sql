-- uses: clean_fund_trades, past_scores = new_fund_propensity @ 2020-08-14
SELECT *, uid IN (
    SELECT uid FROM clean_fund_trades
    WHERE business_code = '120' AND app_amt > 10 AND occur_date BETWEEN DATE '2020-08-15' AND $as_of
        AND etl_dt <= $as_of
) AS bought
FROM past_scores
