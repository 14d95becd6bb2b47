-- uses: tag_affinity, tag_index
SELECT DISTINCT uid, position, round(score::VARCHAR::DECIMAL(38, 8), 2) AS entry
FROM tag_affinity JOIN tag_index ON tag = tag_type
WHERE abs(entry) < 100000000
