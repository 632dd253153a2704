WITH fetches AS (
    SELECT fetch_id, count(*) FILTER (document IS NULL) AS n_failed_pages
    FROM {{ parsed_bodies(market_pages) }}
    WHERE dataset = 'prices'
    GROUP BY ALL
),
records AS (
    SELECT fetch_id, is_valid, row_number() OVER (
        PARTITION BY is_valid, hour_utc, price_area ORDER BY page_id, record_pos
    ) AS sighting
    FROM {{ price_records }}
)
SELECT fetch_id, n_failed_pages,
    count(sighting) AS n_records,
    count(*) FILTER (NOT is_valid) AS n_invalid,
    count(*) FILTER (is_valid AND sighting = 1) AS n_new,
    count(*) FILTER (is_valid AND sighting > 1) AS n_repeated
FROM fetches LEFT JOIN records USING (fetch_id)
GROUP BY ALL
