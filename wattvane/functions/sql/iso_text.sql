-- The time $1 as it is spelled in record keys.
strftime($1 AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
