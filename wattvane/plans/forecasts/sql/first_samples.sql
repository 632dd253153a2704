-- Per station, run and valid time, the first downloaded sample for which $1 holds.
SELECT * FROM {{ station_samples }}
WHERE $1
QUALIFY row_number() OVER (PARTITION BY station_id, model_run, valid_time ORDER BY download_id) = 1
