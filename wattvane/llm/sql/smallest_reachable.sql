-- The component of each id in a table of links a-b, which holds every link in both directions.
WITH RECURSIVE reach(id, other) AS (
    SELECT a, least(a, b) FROM $1
    UNION
    SELECT a, other FROM $1 JOIN reach ON b = id WHERE other < a
)
SELECT id, min(other) AS smallest FROM reach GROUP BY id
