-- uses: new_fund_propensity, earlier = new_fund_propensity @ 2020-08-14
WITH cells AS (
    SELECT is_after, factor, points
    FROM (SELECT false AS is_after, * FROM earlier UNION ALL SELECT true, * FROM new_fund_propensity)
    UNPIVOT INCLUDE NULLS (points FOR factor IN (COLUMNS(* EXCLUDE (is_after, uid, score))))
), shares AS (
    SELECT factor, coalesce(points, 0) AS value,
        count(*) FILTER (NOT is_after) / (SELECT nullif(count(*), 0) FROM earlier) AS share_before,
        count(*) FILTER (is_after) / (SELECT nullif(count(*), 0) FROM new_fund_propensity) AS share_after
    FROM cells
    GROUP BY factor, points
), factors AS (
    SELECT unnest(string_split(
        'eduscore pfscore tagescore risks hfscore amts nfs rds ps assets bnks rs fs hs vts', ' '
    )) AS factor
)
SELECT factor, sum(value * share_before) AS mean_before, sum(value * share_after) AS mean_after,
    sum(abs(share_before - share_after)) / 2 AS shift
FROM factors LEFT JOIN shares USING (factor)
GROUP BY factor
