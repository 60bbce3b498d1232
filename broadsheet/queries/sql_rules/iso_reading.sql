-- The time that a text's first 19 characters spell, or null.
CASE WHEN regexp_full_match(($input)[:19], '\d{8}|\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
      AND NOT starts_with($input, '0000')
     THEN try_strptime(rpad(regexp_replace(($input)[:19], '\D', '', 'g'), 14, '0'), '%Y%m%d%H%M%S') END
