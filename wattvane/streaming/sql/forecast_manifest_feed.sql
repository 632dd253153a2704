SELECT * FROM {{ released_files }}
