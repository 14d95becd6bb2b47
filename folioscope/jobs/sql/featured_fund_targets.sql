-- uses: new_fund_propensity, preferred_fund_types, fund_type_codes, latest_purchases
WITH pairs AS (
    SELECT DISTINCT fund_code, uid, score
    FROM new_fund_propensity JOIN preferred_fund_types USING (uid) JOIN fund_type_codes ON fund_type = cust_fundtype
    WHERE score >= 2.5
)
SELECT fund_code, row_number() OVER (PARTITION BY fund_code ORDER BY score DESC, uid)::INTEGER AS rank_no,
    uid, score AS buy_possibility, count(*) OVER (PARTITION BY fund_code) AS candidates
FROM pairs ANTI JOIN latest_purchases USING (uid, fund_code)
QUALIFY rank_no <= 100
