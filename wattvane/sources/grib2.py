"""The decoded representation of a GRIB file, and an adapter for the pygrib library."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Grid(NamedTuple):
    """A file's cell coordinates and its named layers, in file order. Missing values are masked."""

    lats: np.ndarray
    lons: np.ndarray
    layers: list[tuple[str, np.ma.MaskedArray]]


def decode_with_pygrib(content: bytes) -> Grid:
    """Decode a GRIB file with pygrib, which must be installed on the executors."""
    import pygrib

    messages = [pygrib.fromstring(message) for message in split_messages(content)]
    if not messages:
        return Grid(np.empty(0), np.empty(0), [])
    lats, lons = (axis.ravel() for axis in messages[0].latlons())
    layers = [(message.name, np.ma.ravel(message.values)) for message in messages]
    return Grid(lats, np.where(lons > 180, lons - 360, lons), layers)


def split_messages(content: bytes) -> Iterator[bytes]:
    """Yield each message in a GRIB2 file. Raise ``ValueError`` if one is truncated or invalid."""
    offset = 0
    while offset < len(content):
        message = content[
            offset : offset + int.from_bytes(content[offset + 8 : offset + 16])
        ]
        if (
            message[:4] != b"GRIB"
            or message[7:8] != b"\2"
            or not message.endswith(b"7777")
        ):
            raise ValueError("not a whole message of GRIB edition 2")
        yield message
        offset += len(message)
