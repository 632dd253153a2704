"""A JSON-based fake GRIB format and its decoder, for use in tests."""

import json

import numpy as np

from wattvane.sources.grib2 import Grid

TEMPERATURE = "2 metre temperature"
WIND_SPEED = "10 metre wind speed"


def build_grib_file(
    lats: list[float], lons: list[float], layers: dict[str, list]
) -> bytes:
    """Encode cell coordinates and layers as a fake GRIB file."""
    return json.dumps([lats, lons, layers]).encode()


def decode(content: bytes) -> Grid:
    """Decode a fake GRIB file into a grid; raise ``ValueError`` if the file is truncated."""
    lats, lons, layers = json.loads(content)
    masked_layers = [
        (name, np.ma.masked_invalid(np.array(values, float)))
        for name, values in layers.items()
    ]
    return Grid(np.array(lats), np.array(lons), masked_layers)
