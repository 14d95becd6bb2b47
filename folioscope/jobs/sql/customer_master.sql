SELECT nullif(trim(cust_no, ' '), '') AS uid,
    CASE WHEN regexp_full_match(trim(open_date, ' '), '[0-9]{8}') AND trim(open_date, ' ') >= '0001'
        THEN try_strptime(trim(open_date, ' '), '%Y%m%d')::DATE END AS open_date,
    coalesce(trim(close_date, ' '), '') = '' AS is_open,
    coalesce(trim(cust_status, ' ') = '0' AND trim(is_org, ' ') = '0', false) AS is_active_individual,
    nullif(trim(education_level, ' '), '') AS education_level,
    nullif(trim(profession, ' '), '') AS profession,
    nullif(trim(risk_tolerance, ' '), '') AS risk_tolerance,
    nullif(trim(evaluate_value, ' '), '') AS evaluate_value,
    max_net_asset::DOUBLE AS max_net_asset
FROM customer_info
WHERE cust_no IN (SELECT min(cust_no) FROM customer_info WHERE trim(cust_no, ' ') <> '' GROUP BY trim(cust_no, ' '))
