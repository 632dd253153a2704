-- The value at path $2 of the JSON $1 if it is a string.
CASE WHEN json_type($1, $2) = 'VARCHAR' THEN $1 ->> $2 END
