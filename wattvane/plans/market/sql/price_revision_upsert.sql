WITH held AS (
    SELECT * FROM spot_prices
    QUALIFY row_number() OVER (PARTITION BY hour_utc, price_area ORDER BY seq DESC) = 1
),
fetched AS (
    SELECT * FROM {{ price_records }}
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY hour_utc, price_area ORDER BY page_id DESC, record_pos DESC
    ) = 1
),
compared AS (
    SELECT hour_utc, price_area, h AS was, f AS becomes,
        CASE
            WHEN h.seq IS NULL THEN 'inserted'
            WHEN f.spot_price_dkk <> h.spot_price_dkk THEN 'updated'
            WHEN f.spot_price_eur <> h.spot_price_eur THEN 'updated'
            ELSE 'kept'
        END AS outcome
    FROM held h FULL JOIN fetched f USING (hour_utc, price_area)
)
SELECT hour_utc, price_area,
    if(outcome = 'kept', was.hour_dk, becomes.hour_dk) AS hour_dk,
    if(outcome = 'kept', was.spot_price_dkk, becomes.spot_price_dkk) AS spot_price_dkk,
    if(outcome = 'kept', was.spot_price_eur, becomes.spot_price_eur) AS spot_price_eur,
    if(outcome = 'updated', was.spot_price_eur, NULL) AS previous_eur,
    outcome
FROM compared
