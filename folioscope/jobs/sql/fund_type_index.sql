-- uses: tag_snapshot
SELECT DISTINCT code AS fund_type, dense_rank() OVER (ORDER BY code)::INTEGER AS position
FROM tag_snapshot
WHERE species_type = 'fund_type' AND code IS NOT NULL
