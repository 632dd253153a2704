-- One row per element of the array at path $2 in the sound replies of table $1.
SELECT * EXCLUDE (body, document, items),
    unnest(items) AS item,
    CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
FROM (SELECT *, json_extract(document, $2 || '[*]') AS items FROM {{ parsed_bodies($1) }})
