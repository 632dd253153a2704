-- The text $1 as a UTC time, or null if it is not spelled as one.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?Z?')
    THEN try_cast(rtrim($1, 'Z') AS TIMESTAMP) AT TIME ZONE 'UTC'
END
