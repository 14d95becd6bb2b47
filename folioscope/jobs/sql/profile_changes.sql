-- uses: profile_meanings, earlier = profile_meanings @ 2020-09-04
WITH compared AS (
    SELECT uid, concat_ws(
        '@',
        CASE WHEN a.bought IS DISTINCT FROM b.bought THEN 'buy_fund_type_vector' END,
        CASE WHEN a.buy_possibility IS DISTINCT FROM b.buy_possibility THEN 'buy_possibility' END,
        CASE WHEN a.hold_stock_cycle IS DISTINCT FROM b.hold_stock_cycle THEN 'hold_stock_cycle' END,
        CASE WHEN a.is_push IS DISTINCT FROM b.is_push THEN 'is_push' END,
        CASE WHEN a.interests IS DISTINCT FROM b.interests THEN 'tags_preference_vector' END,
        CASE WHEN a.user_like_fund_type_vector IS DISTINCT FROM b.user_like_fund_type_vector
            THEN 'user_like_fund_type_vector' END
    ) AS changed_fields, concat_ws(
        '@',
        CASE WHEN a.buy_fund_type_vector IS DISTINCT FROM b.buy_fund_type_vector THEN 'buy_fund_type_vector' END,
        CASE WHEN a.tags_preference_vector IS DISTINCT FROM b.tags_preference_vector THEN 'tags_preference_vector' END
    ) AS rewritten_fields
    FROM earlier AS a JOIN profile_meanings AS b USING (uid)
)
SELECT uid, 'changed' AS change, changed_fields FROM compared WHERE changed_fields <> ''
UNION ALL SELECT uid, 'renumbered', rewritten_fields FROM compared WHERE changed_fields = '' AND rewritten_fields <> ''
UNION ALL SELECT uid, 'added', NULL FROM profile_meanings ANTI JOIN earlier USING (uid)
UNION ALL SELECT uid, 'removed', NULL FROM earlier ANTI JOIN profile_meanings USING (uid)
