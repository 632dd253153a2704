-- The UTC date of the time $1.
CAST($1 AT TIME ZONE 'UTC' AS DATE)
