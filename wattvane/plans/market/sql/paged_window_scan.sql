WITH RECURSIVE replies AS (
    SELECT fetch_id, page_offset, page_limit,
        CASE WHEN page_limit > 0 AND json_type(document, '$.records') = 'ARRAY'
            THEN CAST(json_array_length(document, '$.records') AS BIGINT)
        END AS n
    FROM {{ parsed_bodies(market_pages) }}
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_offset ORDER BY page_id DESC) = 1
),
visited AS (
    SELECT DISTINCT fetch_id, CAST(0 AS BIGINT) AS page_offset FROM market_pages
    UNION ALL
    SELECT fetch_id, visited.page_offset + page_limit
    FROM visited JOIN replies USING (fetch_id, page_offset)
    WHERE n >= page_limit
)
SELECT fetch_id,
    arg_max(
        CASE WHEN page_limit IS NULL THEN 'missing' WHEN n IS NULL THEN 'failed' ELSE 'complete' END,
        page_offset
    ) AS outcome,
    max(page_offset) AS stop_offset,
    count(n) AS n_pages,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records
FROM visited LEFT JOIN replies USING (fetch_id, page_offset)
GROUP BY ALL
