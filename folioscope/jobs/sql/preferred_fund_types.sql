-- uses: held_fund_types, suitable_fund_types
SELECT * FROM held_fund_types UNION SELECT * FROM suitable_fund_types
