-- uses: new_fund_propensity
WITH cells AS (
    SELECT uid, score, factor, points::DECIMAL(6, 2) AS points, (SELECT count(*) FROM new_fund_propensity) AS audience
    FROM new_fund_propensity UNPIVOT (points FOR factor IN (COLUMNS(* EXCLUDE (uid, score))))
), lifts AS (
    SELECT *, points * audience - sum(points) OVER (PARTITION BY factor) AS excess FROM cells
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY excess DESC, factor)::INTEGER AS rank_no,
    factor, points::DOUBLE AS points, excess / audience AS lift
FROM lifts
WHERE score >= 2.5 AND excess > 0
QUALIFY rank_no <= 3
