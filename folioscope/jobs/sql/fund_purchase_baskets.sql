-- uses: latest_purchases
-- A frequent set is extended, basket by basket, with every fund that sorts after its last one.
WITH RECURSIVE buyers AS (
    SELECT count(DISTINCT uid) FROM latest_purchases
), contained(uid, items) AS (
    SELECT DISTINCT uid, []::VARCHAR[] FROM latest_purchases
    UNION ALL
    SELECT uid, list_append(items, fund_code)
    FROM contained JOIN latest_purchases USING (uid)
    WHERE fund_code > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, fund_code) >= greatest(3, ((FROM buyers) + 99) // 100)
)
SELECT array_to_string(items, '@') AS funds, len(items)::INTEGER AS set_size, count(*) AS customers,
    count(*) / (FROM buyers) AS support
FROM contained
WHERE len(items) > 0
GROUP BY items
