-- uses: suitable_fund_types, held_fund_types, risk_tolerance
SELECT uid, suitable.cust_fundtype AS suitable_type,
    string_agg(held.cust_fundtype, '@' ORDER BY held.cust_fundtype) AS held_types, score
FROM suitable_fund_types AS suitable JOIN held_fund_types AS held USING (uid) JOIN risk_tolerance USING (uid)
WHERE suitable.cust_fundtype IN ('104', '105', '106') AND held.cust_fundtype IN ('100', '101', '102', '108')
GROUP BY uid, suitable_type, score
