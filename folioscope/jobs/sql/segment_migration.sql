-- uses: customer_segments, earlier = customer_segments @ 2020-08-14
SELECT coalesce(a.is_fund_user || '-' || a.is_stock_user || '-' || a.is_new_user, 'none') AS from_segment,
    coalesce(b.is_fund_user || '-' || b.is_stock_user || '-' || b.is_new_user, 'none') AS to_segment,
    count(*) AS customers
FROM earlier AS a FULL JOIN customer_segments AS b USING (uid)
GROUP BY from_segment, to_segment
