-- uses: customer_profile, tag_entries, tag_index, purchased_fund_types
SELECT *,
    (tags_preference_vector IS NULL, (
        SELECT list((tag, entry) ORDER BY tag, entry)
        FROM tag_entries JOIN tag_index USING (position) WHERE tag_entries.uid = p.uid
    )) AS interests,
    (SELECT list(DISTINCT fund_type ORDER BY fund_type) FROM purchased_fund_types AS t WHERE t.uid = p.uid) AS bought
FROM customer_profile AS p
