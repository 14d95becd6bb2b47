-- uses: tag_affinity
SELECT uid,
    row_number() OVER (
        PARTITION BY uid ORDER BY score::VARCHAR::DECIMAL(38, 8) DESC, tag_type DESC, tag_value DESC NULLS LAST
    )::INTEGER AS rank_no,
    tag_type, tag_value, score, count(*) OVER (PARTITION BY uid) AS set_size
FROM tag_affinity
QUALIFY rank_no <= 10
