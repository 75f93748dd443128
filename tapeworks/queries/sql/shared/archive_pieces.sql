SELECT * FROM (
    SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^\s+|\s+$', '', 'g') AS payload
    FROM (
        SELECT * EXCLUDE (body),
               regexp_split_to_array(regexp_replace(body, '\}\s*\{', '}' || chr(10) || '{', 'g'), '[\r\n]') AS pieces
        FROM @archive_files
    )
)
WHERE payload <> ''
