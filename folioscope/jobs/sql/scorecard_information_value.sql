-- uses: past_scores_with_outcome
WITH bins AS (
    SELECT factor, count(*) FILTER (bought) + 0.5 AS buyers, count(*) FILTER (NOT bought) + 0.5 AS rest
    FROM past_scores_with_outcome UNPIVOT INCLUDE NULLS (points FOR factor IN (COLUMNS(* EXCLUDE (uid, score, bought))))
    GROUP BY factor, points
), totals AS (
    SELECT factor, sum(buyers) AS all_buyers, sum(rest) AS all_rest FROM bins GROUP BY factor
)
SELECT factor, count(*) AS bins,
    sum((buyers / all_buyers - rest / all_rest) * (ln(buyers / all_buyers) - ln(rest / all_rest))) AS information_value
FROM bins JOIN totals USING (factor)
GROUP BY factor
