-- Every position that is a cell of some received file.
SELECT DISTINCT unnest(lats) AS lat, unnest(lons) AS lon FROM forecast_files WHERE http_status = 200
