SELECT *, concat_ws('#', tag_value, tag_type) AS tag
FROM (
    SELECT nullif(trim(code, ' '), '') AS code, nullif(trim(species_type, ' '), '') AS species_type,
        nullif(trim(tag_type, ' '), '') AS tag_type, nullif(trim(tag_value, ' '), '') AS tag_value, weight
    FROM instrument_tags
    WHERE init_date = $as_of
)
