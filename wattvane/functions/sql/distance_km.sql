-- The great-circle distance between the lat and lon of $1 and those of $2.
2 * 6371 * asin(sqrt(least(1,
    pow(sin((radians($2.lat) - radians($1.lat)) / 2), 2)
    + cos(radians($1.lat)) * cos(radians($2.lat))
    * pow(sin((radians($2.lon) - radians($1.lon)) / 2), 2)
)))
