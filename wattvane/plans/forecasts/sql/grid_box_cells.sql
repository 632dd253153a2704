WITH kept AS (
    SELECT * FROM (SELECT *, unnest({{ needed_layers }}) AS wanted FROM forecast_files)
    WHERE http_status = 200
        AND list_contains(list_transform(layers, lambda layer: layer.layer_name), wanted)
),
cells AS (
    SELECT download_id, wanted AS layer_name,
        CAST(generate_subscripts(lats, 1) - 1 AS INTEGER) AS cell_pos,
        model_run, valid_time, unnest(lats) AS lat, unnest(lons) AS lon,
        unnest({{ first_layer(wanted) }}) AS cell_value
    FROM kept
)
SELECT * FROM cells WHERE lon BETWEEN 7 AND 16 AND lat BETWEEN 54 AND 58
