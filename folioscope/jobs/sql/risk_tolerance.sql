-- uses: drawdown_ranks, customer_master
SELECT uid,
    CASE WHEN is_active_individual AND max_net_asset > 0
        THEN coalesce(25 * (list_position(['C1', 'C2', 'C3', 'C4', 'C5'], master.risk_tolerance) - 1), 50)
    END AS risk_score,
    ((20000 * place + investors) // (2 * investors)) / 1e2 AS max_retracement_score,
    ((10000 * place + 100 * risk_score * investors + investors) // (2 * investors)) / 1e2 AS score
FROM drawdown_ranks LEFT JOIN customer_master AS master USING (uid)
