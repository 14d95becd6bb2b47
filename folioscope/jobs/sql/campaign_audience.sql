-- uses: due_campaigns, eligible_audience, customer_segments, recent_redeemers
WITH members(name, uid) AS (
    SELECT 'all', uid FROM eligible_audience
    UNION ALL SELECT 'fund', uid FROM customer_segments WHERE is_fund_user = 1
    UNION ALL SELECT 'lapsed', uid FROM customer_segments WHERE is_fund_user = 2
    UNION ALL SELECT 'stock', uid FROM customer_segments WHERE is_stock_user = 1
    UNION ALL SELECT 'new', uid FROM customer_segments WHERE is_new_user = 1
    UNION ALL SELECT 'redeemer', uid FROM recent_redeemers
), named AS (
    SELECT task_id, scope, trim(unnest(split(names, '|')), ' ') AS name
    FROM (UNPIVOT due_campaigns ON client_scope, apply_client_scope, reject_client INTO NAME scope VALUE names)
), covered AS (
    SELECT task_id, uid, list(scope) AS scopes
    FROM named JOIN members USING (name) SEMI JOIN eligible_audience USING (uid)
    GROUP BY task_id, uid
)
SELECT task_id, uid, CASE
    WHEN NOT list_contains(scopes, 'apply_client_scope') THEN 'out_of_scope'
    WHEN list_contains(scopes, 'reject_client') THEN 'rejected'
    WHEN uid IN (
        SELECT trim(cust_no, ' ') FROM campaign_responses WHERE trim(response, ' ') = 'opt_out' AND etl_dt <= $as_of
    ) THEN 'opted_out'
    WHEN uid IN (
        SELECT trim(cust_no, ' ') FROM campaign_deliveries
        WHERE etl_dt <= $as_of AND sent_at::DATE BETWEEN $as_of - 6 AND $as_of - 1
        GROUP BY 1 HAVING count(DISTINCT sent_at::DATE) >= 3
    ) THEN 'resting'
    ELSE 'included'
END AS status
FROM covered
WHERE list_contains(scopes, 'client_scope')
