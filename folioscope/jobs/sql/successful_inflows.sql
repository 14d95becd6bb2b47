SELECT * FROM (
    SELECT nullif(trim(cust_no, ' '), '') AS uid, etl_dt, occur_bal,
        CASE WHEN request_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(request_date::VARCHAR, '%Y%m%d')::DATE END AS request_date
    FROM bank_transfers
    WHERE trim(request_type, ' ') = '01' AND trim(return_info, ' ') = '交易成功'
)
WHERE uid IS NOT NULL AND request_date IS NOT NULL
