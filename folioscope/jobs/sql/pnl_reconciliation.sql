WITH checked AS (
    SELECT etl_dt,
        coalesce(trim(cust_no, ' '), '') <> '' AND
            CASE WHEN occur_date BETWEEN 10000000 AND 99999999
                THEN try_strptime(occur_date::VARCHAR, '%Y%m%d')::DATE END
            IS NOT NULL AS usable,
        d_profit + d_asset_in - d_asset_out - (current_position_asset + current_midway_asset - current_debt)
            + (d_begin_position + d_begin_midway_asset - d_begin_debt) AS gap
    FROM security_pnl
)
SELECT etl_dt, count(*) FILTER (NOT usable) AS unusable, count(*) FILTER (usable AND gap IS NULL) AS incomplete,
    count(*) FILTER (usable AND gap <> 0) AS unbalanced, count(*) FILTER (usable AND gap = 0) AS balanced,
    coalesce(sum(abs(gap)) FILTER (usable), 0)::DOUBLE AS gap_amount
FROM checked
GROUP BY etl_dt
