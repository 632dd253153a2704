"""Shared storage utilities built on the same Hadoop FileSystem API that Spark uses for I/O."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_temp_table_scope: ContextVar[ExitStack | None] = ContextVar(
    "scope of temporary tables", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark resolves ``path`` to, for use outside the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's direct children; empty if the directory does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Concatenate in the JVM: one Py4J call per path would take seconds for a few thousand paths.
    lines = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in lines.split("\n") if line]


def list_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of a directory's ``<prefix><number>`` entries, ascending."""
    names = list_names(spark, folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path not used before, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a local master may leave that unset; it then gets one temporary folder per process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_root()
    return f"{root.rstrip('/')}/wattvane/{label}-{uuid.uuid4().hex}"


@cache
def _local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='wattvane-')}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory, deleted when the enclosing ``temporary_tables`` block exits.

    Outside such a block, it is deleted when the application exits.
    """
    folder = scratch_folder(spark, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if scope := _temp_table_scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` to a ``temporary_folder`` that survives executor loss."""
    spark = df.sparkSession
    path = f"{temporary_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block.

    DataFrames derived from them must be written or collected before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_temp_table_scope.reset, _temp_table_scope.set(scope))
        yield
