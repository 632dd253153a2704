-- The value at path $2 of the JSON $1 if it is a number.
CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST($1 ->> $2 AS DOUBLE) END
