-- uses: due_campaigns, campaign_audience, customer_master, net_assets, click_activity, fund_factor_table
-- The scores of ticket_fit, for the factor columns that its versions have used so far.
WITH available(factor_table, factor_column, entity, amount) AS (
    SELECT 'customer_master', 'max_net_asset', uid, max_net_asset::DOUBLE FROM customer_master
    UNION ALL SELECT 'net_assets', 'net_asset', uid, net_asset FROM net_assets
    UNION ALL SELECT 'click_activity', 'vtimes', uid, vtimes FROM click_activity
    UNION ALL SELECT 'fund_factor_table', 'held_value', fund_code, held_value FROM fund_factor_table
    UNION ALL SELECT 'fund_factor_table', 'holders', fund_code, holders FROM fund_factor_table
    UNION ALL SELECT 'fund_factor_table', 'buyers', fund_code, buyers FROM fund_factor_table
), own AS (
    SELECT * FROM due_campaigns WHERE trim(algorithm_name, ' ') = 'ticket_fit'
), bound AS (
    SELECT task_id, entity, map(list(factor_name), list(amount)) AS factor
    FROM (SELECT task_id, unnest(factors, recursive := true) FROM own) JOIN available USING (factor_table, factor_column)
    GROUP BY task_id, entity
), series AS (
    SELECT DISTINCT task_id, trim(algorithm_version, ' ') AS algorithm_version, trim(unnest(fund_codes), ' ') AS fund_code
    FROM own
)
SELECT a.task_id, uid, fund_code, algorithm_version, round(
    (1 + coalesce(c.factor['views'], 0)) / (1 + abs(ln(c.factor['wealth'] * f.factor['investors'] / f.factor['money']))), 6
) AS score
FROM campaign_audience AS a
JOIN series USING (task_id)
JOIN bound AS c ON c.task_id = a.task_id AND c.entity = uid
JOIN bound AS f ON f.task_id = a.task_id AND f.entity = fund_code
WHERE status = 'included' AND c.factor['wealth'] > 0 AND f.factor['investors'] > 0 AND f.factor['money'] > 0
