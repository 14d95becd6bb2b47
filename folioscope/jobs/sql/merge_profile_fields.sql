WITH deletions AS (
    SELECT cache_key, member, max(change_id) AS deleted_at FROM cache_changes WHERE command = 'delete' GROUP BY ALL
), fields AS (
    SELECT cache_key, member AS field_name,
        coalesce(
            arg_max(field_value, change_id) FILTER (command = 'update' AND trim(field_value, E' \t\r\n') <> ''),
            arg_min(field_value, change_id) FILTER (command = 'fill' AND field_value IS NOT NULL)
        ) AS field_value
    FROM cache_changes LEFT JOIN deletions USING (cache_key, member)
    WHERE deleted_at IS NULL OR change_id > deleted_at
    GROUP BY cache_key, member
)
SELECT * FROM fields WHERE field_value IS NOT NULL
