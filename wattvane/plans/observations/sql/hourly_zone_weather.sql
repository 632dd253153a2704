WITH hours AS {{ station_hours }}
SELECT * FROM {{ zone_measures(hours, hour_start) }}
