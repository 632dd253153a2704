-- The text $1, with a decimal comma or dot, as a finite 32-bit float.
CASE WHEN regexp_full_match(replace($1, ',', '.'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(replace($1, ',', '.') AS FLOAT))
    THEN try_cast(replace($1, ',', '.') AS FLOAT)
END
