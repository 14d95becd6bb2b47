-- uses: clean_pnl, clean_stock_holdings
WITH closing_positions AS (
    SELECT uid, trim(sec_code, ' ') AS security, occur_date, coalesce(sum(current_position_asset), 0) AS closing
    FROM clean_pnl
    WHERE security <> '' AND occur_date <= $as_of AND etl_dt <= $as_of
    GROUP BY uid, security, occur_date
), held_positions AS (
    SELECT uid, sec_code AS security, occur_date, coalesce(sum(stock_asset), 0) AS held
    FROM clean_stock_holdings
    WHERE security IS NOT NULL AND occur_date <= $as_of AND etl_dt <= $as_of
    GROUP BY uid, security, occur_date
)
SELECT occur_date, count(*) FILTER (closing = held) AS agreeing, count(*) FILTER (closing <> held) AS differing,
    count(*) - count(held) AS only_in_pnl, count(*) - count(closing) AS only_in_holdings,
    coalesce(sum(abs(closing - held)), 0)::DOUBLE AS gap_amount
FROM closing_positions FULL JOIN held_positions USING (uid, security, occur_date)
GROUP BY occur_date
