-- The training table with finite numbers or null in its features and price.
SELECT sample_id, hour_start, price_area,
    {{ decimal_comma(temperature) }} AS temperature,
    {{ decimal_comma(wind) }} AS wind,
    {{ decimal_comma(sunshine) }} AS sunshine,
    {{ decimal_comma(rain) }} AS rain,
    if(isfinite(price), price, NULL) AS price
FROM price_training
