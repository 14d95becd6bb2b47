-- uses: purchased_fund_types, preferred_fund_types, fund_type_index
WITH bought AS (
    SELECT uid, string_agg(position || '#1', ',' ORDER BY position) AS buy_fund_type_vector
    FROM (SELECT DISTINCT uid, position FROM purchased_fund_types JOIN fund_type_index USING (fund_type))
    GROUP BY uid
), liked AS (
    SELECT uid, coalesce(string_agg(cust_fundtype, '@' ORDER BY cust_fundtype), '') AS user_like_fund_type_vector
    FROM (SELECT DISTINCT uid, cust_fundtype FROM preferred_fund_types)
    GROUP BY uid
)
SELECT * FROM bought FULL JOIN liked USING (uid)
