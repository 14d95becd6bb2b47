WITH changes AS (
    SELECT DISTINCT change_id, cache_key, member, command, score
    FROM cache_changes
    WHERE command = 'remove' OR (command IN ('set', 'incr') AND score IS NOT NULL)
)
SELECT cache_key, member, sum(score)::DOUBLE AS score
FROM changes AS this
WHERE command <> 'remove' AND NOT EXISTS (
    FROM changes AS later
    WHERE later.cache_key = this.cache_key AND later.member = this.member
        AND later.change_id > this.change_id AND later.command <> 'incr'
)
GROUP BY cache_key, member
