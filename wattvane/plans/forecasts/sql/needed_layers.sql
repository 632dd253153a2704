-- The names of the layers that the measures are made from.
[
    '2 metre temperature', '2 metre specific humidity',
    '10 metre wind direction', '10 metre wind speed',
    'Low cloud cover', 'Medium cloud cover', 'High cloud cover'
]
