-- The recorded requests in table $1, with the JSON document of each sound reply.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS document
FROM $1
