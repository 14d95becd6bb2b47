-- uses: tag_snapshot
SELECT DISTINCT fund.code AS fund_code, entry.code AS fund_type
FROM tag_snapshot AS fund JOIN tag_snapshot AS entry USING (tag_value)
WHERE fund.species_type = 'fund' AND fund.tag_type = 'dfType' AND fund.code <> '863001'
    AND entry.species_type = 'fund_type' AND entry.code IS NOT NULL
