-- Per station and valid time, the latest run's temperature and wind among samples where $1 holds.
SELECT * FROM {{ station_samples }}
WHERE has_temperature_and_wind AND $1
QUALIFY row_number() OVER (
    PARTITION BY station_id, valid_time ORDER BY model_run DESC, download_id
) = 1
