SELECT * FROM (
    SELECT nullif(trim(cust_no, ' '), '') AS uid,
        CASE WHEN occur_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(occur_date::VARCHAR, '%Y%m%d')::DATE END AS occur_date,
        * EXCLUDE (cust_no, occur_date),
        row_number() OVER (PARTITION BY security_pnl) AS copy_no
    FROM security_pnl
)
WHERE uid IS NOT NULL AND occur_date IS NOT NULL
