SELECT *
FROM campaigns JOIN algorithms USING (algorithm_id)
WHERE trim(is_del, ' ') = '0' AND trim(algorithm_state, ' ') = '0'
    AND $as_of BETWEEN task_sdate AND coalesce(task_edate, $as_of)
    AND (trim(trigger_type, ' ') = 'DAY' OR trim(trigger_type, ' ') = 'WEEK' AND ($as_of - task_sdate) % 7 = 0)
