-- uses: tag_snapshot, fund_type_codes, latest_purchases, clean_fund_holdings
WITH today AS (SELECT * FROM clean_fund_holdings WHERE occur_date = $as_of AND etl_dt = $as_of)
SELECT code AS fund_code,
    (SELECT string_agg(fund_type, '@' ORDER BY fund_type) FROM fund_type_codes AS t WHERE t.fund_code = code)
        AS fund_types,
    count(DISTINCT tag) AS tag_count,
    (SELECT count(*) FROM latest_purchases AS p WHERE p.fund_code = code) AS buyers,
    (SELECT count(DISTINCT uid) FROM today WHERE today.fund_code = code) AS holders,
    (SELECT coalesce(sum(stock_asset), 0)::DOUBLE FROM today WHERE today.fund_code = code) AS held_value
FROM tag_snapshot
WHERE species_type = 'fund' AND code <> '863001'
GROUP BY code
