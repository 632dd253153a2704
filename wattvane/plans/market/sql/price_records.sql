-- Every element of records on the sound price pages.
SELECT fetch_id, page_id, item_pos AS record_pos,
    {{ json_string(item, '$.HourUTC') }} AS hour_utc,
    {{ json_string(item, '$.HourDK') }} AS hour_dk,
    {{ json_string(item, '$.PriceArea') }} AS price_area,
    {{ json_number(item, '$.SpotPriceDKK') }} AS spot_price_dkk,
    {{ json_number(item, '$.SpotPriceEUR') }} AS spot_price_eur,
    (hour_utc || hour_dk || price_area || spot_price_dkk || spot_price_eur) IS NOT NULL AS is_valid
FROM {{ body_items(market_pages, '$.records') }}
WHERE dataset = 'prices'
