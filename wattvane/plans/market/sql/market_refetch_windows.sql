WITH fetches AS (
    SELECT fetch_id, dataset, window_start AS low, window_end AS high, outcome
    FROM market_pages JOIN {{ paged_window_scan }} USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page_id) = 1
),
-- A hole in the prices counts as a failed fetch that is later than all others.
claims AS (
    SELECT * FROM fetches
    UNION ALL
    SELECT 9223372036854775807, 'prices', gap_start, gap_end, 'failed'
    FROM {{ price_gap_ranges }} WHERE price_area IN ('DK1', 'DK2')
),
edges AS (SELECT DISTINCT dataset, unnest([low, high]) AS edge FROM claims),
states AS (
    SELECT e.dataset, edge, coalesce(arg_max(outcome, fetch_id) <> 'complete', false) AS is_due
    FROM edges e LEFT JOIN claims c ON c.dataset = e.dataset AND low <= edge AND edge < high
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY is_due <> lag(is_due, 1, false) OVER (PARTITION BY dataset ORDER BY edge)
),
stretches AS (
    SELECT dataset, edge AS low, lead(edge) OVER (PARTITION BY dataset ORDER BY edge) AS high
    FROM changes QUALIFY is_due
)
SELECT dataset, greatest(low, high - to_hours(168 * (week + 1))) AS window_start,
    high - to_hours(168 * week) AS window_end
FROM (
    SELECT *, unnest(range((epoch_us(high) - epoch_us(low) - 1) // 604800000000 + 1)) AS week
    FROM stretches
)
