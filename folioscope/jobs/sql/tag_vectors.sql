-- uses: tag_affinity, tag_entries
SELECT uid, coalesce(string_agg(position || '#' || entry, ',' ORDER BY position, entry), '') AS tags_preference_vector
FROM (SELECT DISTINCT uid FROM tag_affinity) LEFT JOIN tag_entries USING (uid)
GROUP BY uid
