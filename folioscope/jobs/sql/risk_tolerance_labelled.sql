-- uses: drawdown_ranks, customer_master
SELECT uid,
    CASE WHEN evaluate_value LIKE 'C1%' THEN 0
        WHEN evaluate_value IS NOT NULL THEN coalesce(25 * list_position(['C2', 'C3', 'C4', 'C5'], evaluate_value), 50)
    END AS risk_score,
    ((20000 * place + investors) // (2 * investors)) / 1e2 AS max_retracement_score,
    ((10000 * place + 100 * risk_score * investors + investors) // (2 * investors)) / 1e2 AS score
FROM drawdown_ranks LEFT JOIN customer_master AS master USING (uid)
