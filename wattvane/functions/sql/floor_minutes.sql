-- The time $1 cut down to a multiple of $2 minutes.
to_timestamp(floor(epoch($1) / (60 * $2)) * 60 * $2)
