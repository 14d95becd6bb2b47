-- uses: customer_features, eligible_audience
SELECT * EXCLUDE (evaluate_value) FROM customer_features WHERE uid IN (SELECT uid FROM eligible_audience)
