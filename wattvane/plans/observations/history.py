"""Ingest historical observations from the provider's ZIP archives of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.json_values import json_number, json_string, with_parsed_json
from wattvane.functions.times import parse_iso_time
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import last_per_key
from wattvane.operators.validation import missing_fields
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.observations.readings import READING_KEY
from wattvane.session import cached, run_concurrently
from wattvane.sinks.tables import UpsertTable
from wattvane.sources.archives import archive_lines, archive_problems, unpack_archives
from wattvane.sources.tables import read_table

_VERSION_COLUMNS = (*READING_KEY, "reading", "created")
_LINE_KEY = ("archive_id", "member_name", "line_no")
_LINE_SCHEMA = """properties STRUCT<
    stationId VARIANT, parameterId VARIANT, value VARIANT, observed STRING, created STRING>"""


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse lines as observations. Invalid rows keep the raw ``line`` and list missing fields."""
    properties = F.col("document.properties")
    fields = {
        "station_id": json_string(properties["stationId"]),
        "parameter_id": json_string(properties["parameterId"]),
        "observed": parse_iso_time(properties["observed"]),
        "reading": json_number(properties["value"]),
        "created": parse_iso_time(properties["created"]),
    }
    return (
        with_parsed_json(lines, F.col("line"), _LINE_SCHEMA)
        .withColumns(fields)
        .withColumn(
            "missing_fields", missing_fields({name: F.col(name) for name in fields})
        )
        .withColumn("line", F.when(F.col("missing_fields") != "", F.col("line")))
        .select(*lines.columns, *fields, "missing_fields")
    )


def _newer_than_stored(archived: DataFrame, target: UpsertTable) -> DataFrame:
    """Return the latest archived readings that are missing from or outdated in ``target``."""
    existing = target.matching(archived, READING_KEY)
    existing = existing.select(*READING_KEY, F.col("created").alias("held_created"))
    is_insert = F.col("held_created").isNull()
    is_update = F.col("created") > F.col("held_created")
    return (
        last_per_key(archived, READING_KEY, "created", "reading")
        .join(existing, list(READING_KEY), "left")
        .where(is_insert | is_update)
        .select(
            *_VERSION_COLUMNS,
            F.when(is_insert, "inserted").otherwise("updated").alias("origin")
        )
    )


@job
def history_archive_extract(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Extract raw lines from the downloaded archives.

    Writes the ``lines`` and ``bad_archives`` tables. Extraction is all-or-nothing per archive, and
    reruns append only new archives.
    """
    workspace = Workspace(spark, "history_archive_extract", options)
    lines_table = workspace.table("lines")
    archives = read_table(spark, data_dir, "observation_archives")
    if lines_table.batches():
        extracted_ids = lines_table.read().select("archive_id").distinct()
        archives = archives.join(extracted_ids, "archive_id", "left_anti")
    with cached(unpack_archives(archives)) as blocks:
        run_concurrently(
            spark,
            lambda: lines_table.append(
                archive_lines(blocks.where(~F.col("superseded")))
            ),
            lambda: workspace.table("bad_archives", ["archive_id"]).insert_new(
                archive_problems(blocks)
            ),
        )
    return lines_table.read()


@job
def history_observation_merge(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Upsert archived readings into the observation table, keeping the latest by ``created``.

    The ``observations`` table is seeded with the latest stored version of each reading, and
    ``origin`` records whether a row was ``kept``, ``updated`` or ``inserted``. Unreadable input is
    quarantined in ``bad_archives`` and ``bad_lines``.
    """
    workspace = Workspace(spark, "history_observation_merge", options)
    target = workspace.upsert_table("observations", READING_KEY, prune_by="observed")
    if not target.batches():
        stored = last_per_key(
            read_table(spark, data_dir, "observations"), READING_KEY, "seq"
        )
        target.append(stored.select(*_VERSION_COLUMNS, F.lit("kept").alias("origin")))

    blocks = unpack_archives(read_table(spark, data_dir, "observation_archives"))
    with cached(
        parse_archive_lines(archive_lines(blocks, keep_problems=True))
    ) as parsed:
        lines = parsed.where(F.col("problem").isNull())
        is_valid = F.col("missing_fields") == ""
        bad_lines = lines.where(~is_valid).select(*_LINE_KEY, "missing_fields", "line")
        changes = _newer_than_stored(
            lines.where(is_valid).select(*_VERSION_COLUMNS), target
        )
        run_concurrently(
            spark,
            lambda: target.append(changes),
            lambda: workspace.table("bad_lines", _LINE_KEY).insert_new(bad_lines),
            lambda: workspace.table("bad_archives", ["archive_id"]).insert_new(
                archive_problems(parsed)
            ),
        )
    return target.read()
