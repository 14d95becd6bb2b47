-- uses: tag_entries, tag_index, tag_snapshot, latest_purchases
WITH matches AS (
    SELECT uid, code AS fund_code, sum(entry::DECIMAL(20, 2) * coalesce(weight, 0)) AS total
    FROM tag_entries JOIN tag_index USING (position) JOIN tag_snapshot USING (tag)
    WHERE species_type = 'fund' AND code <> '863001'
    GROUP BY uid, code
    HAVING total > 0
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY total DESC, fund_code)::INTEGER AS rank_no,
    fund_code, total::DOUBLE AS match_score
FROM matches ANTI JOIN latest_purchases USING (uid, fund_code)
QUALIFY rank_no <= 5
