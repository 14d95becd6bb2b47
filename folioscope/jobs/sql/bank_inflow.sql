-- uses: successful_inflows
SELECT uid, sum(occur_bal)::DOUBLE AS bnk_in
FROM successful_inflows
WHERE request_date BETWEEN $as_of - 7 AND $as_of AND etl_dt BETWEEN $as_of - 7 AND $as_of
GROUP BY uid
