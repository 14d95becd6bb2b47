-- uses: merge_profile_fields, customer_profile
WITH patch AS (
    SELECT cache_key, field_name, field_value
    FROM (
        SELECT 'profile:' || uid AS cache_key, tags_preference_vector, buy_fund_type_vector, user_like_fund_type_vector,
            is_push::VARCHAR AS is_push, printf('%.2f', buy_possibility) AS buy_possibility
        FROM customer_profile
    ) UNPIVOT (field_value FOR field_name IN (
        tags_preference_vector, buy_fund_type_vector, user_like_fund_type_vector, is_push, buy_possibility
    ))
    WHERE field_value <> ''
)
SELECT *, 'kept' AS action FROM merge_profile_fields ANTI JOIN patch USING (cache_key, field_name)
UNION ALL
SELECT *, 'updated' FROM patch SEMI JOIN merge_profile_fields USING (cache_key, field_name)
UNION ALL
SELECT *, 'inserted' FROM patch ANTI JOIN merge_profile_fields USING (cache_key, field_name)
