"""Writers: typed Parquet tables, rejected-row quarantines and the JSON wire format.

Tables are plain Parquet folders. A job that changes a table writes a new
folder and never overwrites the folder it reads from, so a failed run leaves
the inputs intact and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import SCHEMAS, conform


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of the entries of a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in fs.listStatus(folder)]


def read_if_exists(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The typed table at ``path``, or an empty table of that layout when there is none."""
    if path_exists(spark, path):
        return conform(spark.read.parquet(path), name)
    return spark.createDataFrame([], SCHEMAS[name])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    write_parquet(df, path, "append", partition_by)


def add_rejects(df: DataFrame, path: str) -> None:
    """Add rejected rows to those at ``path``; rows that are there already, as after a retry, aren't repeated."""
    df = df.distinct()
    if path_exists(df.sparkSession, path):
        df = materialize(df.subtract(df.sparkSession.read.schema(df.schema).parquet(path)))
    append_parquet(df, path)


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def json_objects(df: DataFrame, columns: list[str]) -> F.Column:
    """One JSON object per row with camel-case keys, explicit nulls, numbers for decimals
    and ISO-8601 UTC times."""
    fields = [F.col(c).alias(camel_case(c)) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def export_json(df: DataFrame) -> DataFrame:
    """``df`` as one JSON text per row (column ``json``) in the wire format."""
    return df.select(json_objects(df, df.columns).alias("json"))


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one JSON text per line to a new folder."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a pattern matching one file.

    A file stream watches a folder for new files. A table stored as a single
    file is watched through a glob that matches exactly that file.
    """
    if is_directory(spark, path):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{tail[:-1]}[{tail[-1]}]"
