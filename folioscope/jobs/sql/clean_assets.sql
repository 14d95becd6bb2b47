SELECT nullif(trim(cust_no, ' '), '') AS uid, * EXCLUDE (cust_no)
FROM account_assets
WHERE uid IS NOT NULL
