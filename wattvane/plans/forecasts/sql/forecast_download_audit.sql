WITH downloads AS (
    SELECT *, CAST(coalesce(len(list_intersect(
        list_transform(layers, lambda layer: layer.layer_name), {{ needed_layers }}
    )), 0) AS INTEGER) AS n_layers
    FROM forecast_files
)
SELECT download_id, file_name,
    {{ iso_text(model_run) }} || '_' || {{ iso_text(valid_time) }} AS log_key,
    n_layers,
    CASE
        WHEN http_status IS NULL THEN 'failed'
        WHEN http_status <> 200 THEN 'expired'
        WHEN coalesce(len(layers), 0) = 0 THEN 'empty'
        WHEN n_layers < 7 THEN 'incomplete'
        WHEN download_id > min(download_id) FILTER (http_status = 200 AND n_layers = 7)
            OVER (PARTITION BY file_name) THEN 'repeated'
        ELSE 'usable'
    END AS outcome
FROM downloads
