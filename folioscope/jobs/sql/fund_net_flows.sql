-- uses: clean_fund_trades
SELECT fund_code, week_start, money_in::DOUBLE AS bought, money_out::DOUBLE AS redeemed,
    (money_in - money_out)::DOUBLE AS net_flow,
    sum(money_in - money_out) OVER (PARTITION BY fund_code ORDER BY week_start)::DOUBLE AS net_flow_to_date
FROM (
    SELECT fund_code, date_trunc('week', occur_date)::DATE AS week_start,
        coalesce(sum(cfm_amt) FILTER (business_code IN ('120', '122')), 0) AS money_in,
        coalesce(sum(cfm_amt) FILTER (business_code IN ('124', '142')), 0) AS money_out
    FROM clean_fund_trades
    WHERE business_code IN ('120', '122', '124', '142') AND occur_date <= $as_of AND etl_dt <= $as_of
    GROUP BY fund_code, week_start
)
