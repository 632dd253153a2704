"""Download binary forecast files to shared storage and decode them in parallel."""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from http import HTTPStatus

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattvane import storage
from wattvane.functions.geo import BoundingBox
from wattvane.session import repartition_for_compute
from wattvane.sources.grib2 import Grid
from wattvane.sources.http import Transport, is_transient

Decoder = Callable[[bytes], Grid]

_DOWNLOAD_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("stored_name", pa.string()),
        ("http_status", pa.int32()),
        ("outcome", pa.string()),
        ("n_bytes", pa.int64()),
    ]
)

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_LAYER_TYPE = pa.struct(
    [("layer_name", pa.string()), ("cell_values", _DOUBLE_LIST_TYPE)]
)
_DECODED_SCHEMA = pa.schema(
    [
        ("stored_name", pa.string()),
        ("problem", pa.string()),
        ("lats", _DOUBLE_LIST_TYPE),
        ("lons", _DOUBLE_LIST_TYPE),
        ("layers", pa.list_(_LAYER_TYPE)),
    ]
)


def download_files(files: DataFrame, folder: str, transport: Transport) -> DataFrame:
    """Lazily download each ``file_name`` from its ``url`` when an action runs on the result.

    ``outcome`` is ``downloaded``, ``present`` if the file already exists, ``expired`` for a
    permanent HTTP error, or ``failed`` for a retryable one. Files are written to a temporary path
    and renamed when complete, so a task can safely fail and be retried at any point.
    """
    uri = storage.qualify_path(files.sparkSession, folder)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                name = row["stored_name"] = stored_name(row["file_name"])
                row.update(
                    _download(row["url"], transport, file_system, f"{root}/{name}")
                )
            yield pa.RecordBatch.from_pylist(rows, _DOWNLOAD_SCHEMA)

    requests = repartition_for_compute(files.select("file_name", "url"), "file_name")
    return requests.mapInArrow(download_partition, from_arrow_schema(_DOWNLOAD_SCHEMA))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``stored_name`` of each non-empty file in ``folder`` without reading its content."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("stored_name"))


def decode_files(
    files: DataFrame,
    folder: str,
    decoder: Decoder,
    layer_names: Collection[str] | None = None,
    bbox: BoundingBox | None = None,
) -> DataFrame:
    """Decode each ``stored_name`` in ``folder`` into ``lats``, ``lons`` and ``layers``.

    Decoding errors are reported in ``problem``. Tasks read their files directly, one at a time, and
    immediately filter by ``layer_names`` and ``bbox``, so only the selected data reaches Spark.
    """
    uri = storage.qualify_path(files.sparkSession, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["stored_name"].to_pylist()
        ):
            with file_system.open_input_file(f"{root}/{name}") as stream:
                content = stream.read()
            try:
                row = _crop_grid(decoder(content), layer_names, bbox)
            except (ValueError, RuntimeError) as error:
                row = {"problem": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"stored_name": name, **row}], _DECODED_SCHEMA
            )

    names = repartition_for_compute(files.select("stored_name"), "stored_name")
    return names.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


def stored_name(file_name: str) -> str:
    """Escape a file name for storage to prevent path traversal and hidden files."""
    return re.sub(r"^[._]|[%/\\:\0]", lambda match: f"%{ord(match[0]):02X}", file_name)


def _download(
    url: str, transport: Transport, file_system: FileSystem, target_path: str
) -> dict:
    file_info = file_system.get_file_info(target_path)
    if file_info.type == FileType.File:
        return {
            "http_status": HTTPStatus.OK,
            "outcome": "present",
            "n_bytes": file_info.size,
        }
    status, content = transport(url)
    if status != HTTPStatus.OK:
        return {
            "http_status": status,
            "outcome": "failed" if is_transient(status) else "expired",
        }
    temp_path = f"{posixpath.dirname(target_path)}/_partial-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, target_path)
    return {"http_status": status, "outcome": "downloaded", "n_bytes": len(content)}


def _crop_grid(
    grid: Grid, layer_names: Collection[str] | None, bbox: BoundingBox | None
) -> dict:
    lats, lons, in_bbox = grid.lats, grid.lons, slice(None)
    if bbox is not None:
        in_bbox = (
            (bbox.south <= lats)
            & (lats <= bbox.north)
            & (bbox.west <= lons)
            & (lons <= bbox.east)
        )
    layers = [
        (
            name,
            pa.array(
                np.ma.getdata(values)[in_bbox], mask=np.ma.getmaskarray(values)[in_bbox]
            ),
        )
        for name, values in grid.layers
        if layer_names is None or name in layer_names
    ]
    return {"lats": lats[in_bbox], "lons": lons[in_bbox], "layers": layers}
