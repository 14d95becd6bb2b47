-- uses: fund_affinity, stock_affinity, tag_snapshot
SELECT uid, tag AS tag_type, tag_value, coalesce(sum(product), 0) AS score
FROM (
    SELECT uid, tag, tag_value, score * weight AS product
    FROM fund_affinity JOIN tag_snapshot ON code = fund_code AND species_type = 'fund'
    UNION ALL
    SELECT uid, tag, tag_value, score * weight
    FROM stock_affinity JOIN tag_snapshot ON code = stock_code AND species_type = 'stock'
    WHERE tag_value NOT IN ('上证指数', '中证1000', '中证800', '创业板综', '沪深300', '国企一带一路', '预亏预减', '预盈预增', '500SNLV', '中证500')
)
GROUP BY uid, tag, tag_value
