-- uses: clean_stock_holdings, clean_fund_holdings, tag_snapshot
SELECT tag, count(DISTINCT uid) AS customers
FROM (
    SELECT uid, 'stock' AS species_type, sec_code AS code, occur_date, etl_dt FROM clean_stock_holdings
    UNION ALL
    SELECT uid, 'fund', fund_code, occur_date, etl_dt FROM clean_fund_holdings
)
JOIN tag_snapshot USING (species_type, code)
WHERE occur_date BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of AND etl_dt BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of
GROUP BY tag
