-- uses: merge_profile_fields, customer_master
WITH offers AS (
    SELECT cache_key, field_name, field_value
    FROM (
        SELECT 'profile:' || uid AS cache_key, risk_tolerance, education_level, '0' AS is_push
        FROM customer_master
        WHERE is_open AND is_active_individual
    ) UNPIVOT (field_value FOR field_name IN (risk_tolerance, education_level, is_push))
)
SELECT *, 'kept' AS action FROM merge_profile_fields
UNION ALL
SELECT *, 'inserted' FROM offers ANTI JOIN merge_profile_fields USING (cache_key, field_name)
