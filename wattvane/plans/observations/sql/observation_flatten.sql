SELECT reply_id, feature_pos, station_id, parameter_id, reading,
    {{ iso_time(observed) }} AS observed,
    {{ iso_time(created) }} AS created
FROM {{ reply_features }}
