"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Name prefixes found in a Spark output directory after a completed or interrupted write.
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", "__magic", "spark-staging")

_LISTED_FILES_PER_TASK = 4000


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def resolved_uri(self) -> str:
        """Resolve the URI through any mount table (`viewfs:`). Falls back to `uri` if the path does not exist."""
        return (
            self._system.resolvePath(self._path).toString()
            if self.exists()
            else self.uri()
        )

    def depth(self) -> int:
        """Return the depth of this path from the file system root."""
        return self._system.makeQualified(self._path).depth()

    def hidden_paths(self) -> list[str]:
        """Recursively list hidden paths that Spark's readers skip, excluding `_SUCCESS` and `.crc` files."""
        pattern, matches = (
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self._path.toString()),
            [],
        )
        while self._system.globStatus(self._to_path(f"{pattern}/*")):
            matches += [
                entry.getPath().toString()
                for entry in self._system.globStatus(self._to_path(f"{pattern}/[_.]*"))
            ]
            pattern += "/*"
        return [path for path in matches if not path.endswith(("/_SUCCESS", ".crc"))]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move this path to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"Cannot move {self._path.toString()} to {target._path.toString()}"
            )

    def delete(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` only if the `with` block succeeds.

    The previous output is backed up to the sibling directory `.<name>.earlier` and must be cleaned up
    separately. Raises if `folder` contains anything other than Spark output.
    """
    target = Location(spark, folder)
    for entry in target.names():
        if not entry.lstrip(".").startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"Not replacing {folder}: it holds {entry}, which no job wrote"
            )
    parent, sep, name = folder.rstrip("/").rpartition("/")
    attempt_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{parent}{sep}{name}.writing-{attempt_id}"
    backup_dir = f"{parent}{sep}.{name}.earlier"
    try:
        yield staging_dir
    except BaseException:
        Location(spark, staging_dir).delete()
        raise
    if target.exists():
        Location(spark, backup_dir).make_folder()
        target.rename(Location(spark, f"{backup_dir}/{attempt_id}"))
    Location(spark, staging_dir).rename(target)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `scan_df`, including empty files that the scan skips."""
    spark = scan_df.sparkSession
    # Keep the paths in the JVM, where the scan already holds them.
    paths = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    # Use an RDD: Spark would evaluate projections over a local relation in a single thread during planning.
    paths_rdd = spark._jsc.sc().parallelize(
        paths, paths.size() // _LISTED_FILES_PER_TASK + 1, encoder.clsTag()
    )
    paths_ds = spark._jsparkSession.createDataset(paths_rdd, encoder)
    return DataFrame(paths_ds.toDF(), spark).toDF("uri")


def _percent_decode_expr(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def file_name(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Extract the file name from `uri_col`: the `file=<name>` value if present, else the path relative to `folder`.

    Spark cannot control its output file names, so files exported by a Spark job are stored in partition
    directories containing their URL-encoded name. A restored file may itself be named `file=<name>`.
    """
    prefix_pattern = (
        f"^[^:/]+:(//[^/]*)?(/[^/]+(?=/)){{0,{Location(spark, folder).depth()}}}/"
    )
    relative_path = _percent_decode_expr(
        f"regexp_replace({uri_col}, '{prefix_pattern}', '')"
    )
    partition_pattern = "(?:^|/)file=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)"
    partition_value = _percent_decode_expr(
        f"regexp_extract({relative_path}, '{partition_pattern}')"
    )
    return F.expr(
        f"IF({relative_path} RLIKE '{partition_pattern}', url_decode({partition_value}), {relative_path})"
    )
