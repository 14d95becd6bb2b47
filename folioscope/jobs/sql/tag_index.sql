-- uses: tag_snapshot
SELECT DISTINCT tag, dense_rank() OVER (ORDER BY tag)::INTEGER AS position
FROM tag_snapshot
WHERE species_type IN ('fund', 'stock')
