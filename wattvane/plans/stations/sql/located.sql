-- The rows of table $1 that have a finite position.
SELECT * FROM $1 WHERE isfinite(lat) AND isfinite(lon)
