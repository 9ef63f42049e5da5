"""Read a folder as a downloads table, including every file regardless of name, size or age.

Files may be nested at any depth; a file's parent folder name becomes its `user_id`. The modification
time is used as the download time, unless the file name is stamped with this metadata prefix:

    <microseconds since 1970>~<export id>~<original name>

Use stamped names when files are copied or kept in an object store, which resets their modification times.
Executors do all listing and reading, so they must be able to access the folder's file system through pyarrow.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.sources import task_files
from meterbook.sources.filesystem import Location

cloudpickle.register_pickle_by_value(task_files)

# A file is complete once its size and mtime are stable for QUIET_SECONDS. A run waits up to MAX_WAIT_SECONDS.
QUIET_SECONDS = 1.2
MAX_WAIT_SECONDS = 180

_FILE_SCHEMA = from_arrow_schema(task_files.FILE)
_STAMPED_PATH_PATTERN = r"(?s)([^/]*)/(-?[0-9]+)~(-?[0-9]+)~((?:[^/]++|/~)*+)\z"


class DownloadFolder:
    """A folder of downloads, whose files are represented as DataFrames of (uri, length, modified_ns).

    Raises:
        FileNotFoundError: if the folder does not exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"{path} does not exist.")
        self.spark = spark
        self.uri = location.full_uri()

    def files(self, trigger_df: DataFrame | None = None) -> DataFrame:
        """List all files, distributing subfolders across tasks. With a streaming `trigger_df`, list once per row."""
        trigger_df = (
            self.spark.range(1, numPartitions=1) if trigger_df is None else trigger_df
        )
        null_metadata_cols = [
            F.lit(None).cast("bigint").alias(name) for name in ("length", "modified_ns")
        ]
        return (
            trigger_df.select(F.lit(self.uri).alias("uri"), *null_metadata_cols)
            .mapInArrow(
                partial(task_files.expand_folders, recursive=False), _FILE_SCHEMA
            )
            .repartition(self.spark.sparkContext.defaultParallelism, "uri")
            .mapInArrow(
                partial(task_files.expand_folders, recursive=True), _FILE_SCHEMA
            )
        )

    def finished(
        self, files_df: DataFrame, patience: float = MAX_WAIT_SECONDS
    ) -> DataFrame:
        """Return each file's final metadata. Files still growing after `patience` seconds are left for a later run."""
        wait = partial(
            task_files.wait_until_settled, quiet=QUIET_SECONDS, patience=patience
        )
        return files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "uri"
        ).mapInArrow(wait, _FILE_SCHEMA)

    def move_away(self, files_df: DataFrame, target_dir: str) -> None:
        """Move the files to another folder on the same file system, skipping any modified since they were listed."""
        move = partial(
            task_files.move_unchanged, source=self.uri, target=self.outside(target_dir)
        )
        files_df.mapInArrow(move, _FILE_SCHEMA).count()

    def outside(self, path: str) -> str:
        """Validate that `path` is outside this folder and return its fully qualified URI."""
        uri = Location(self.spark, path).full_uri()
        if f"{uri}/".startswith(f"{self.uri}/"):
            raise ValueError(f"{path} lies within the download folder.")
        return uri


def as_downloads(files_df: DataFrame) -> DataFrame:
    """Map files to (export_id, user_id, file_name, downloaded_at, file). Content is not read until extraction."""
    is_stamped = F.col("uri").rlike(_STAMPED_PATH_PATTERN)
    folder, micros, export_id, name = (
        F.when(is_stamped, F.regexp_extract("uri", _STAMPED_PATH_PATTERN, n))
        for n in (1, 2, 3, 4)
    )
    original_name = F.try_url_decode(F.replace(name, F.lit("/~")))
    micros = F.coalesce(micros.try_cast("bigint"), F.expr("modified_ns div 1000"))
    return files_df.select(
        F.coalesce(export_id.try_cast("bigint"), F.xxhash64(*_FILE_SCHEMA.names)).alias(
            "export_id"
        ),
        F.coalesce(folder, F.regexp_extract("uri", r"([^/]*)/[^/]*\z", 1)).alias(
            "user_id"
        ),
        F.coalesce(original_name, name, F.substring_index("uri", "/", -1)).alias(
            "file_name"
        ),
        F.timestamp_micros(micros).alias("downloaded_at"),
        F.struct(*_FILE_SCHEMA.names).alias("file"),
    )


def build_stamped_path() -> Column:
    """Build a relative path for a download that preserves its export ID and timestamp when read back.

    Characters are escaped only where necessary. Long names are split into path segments with `/~`.
    """
    escaped_name = F.col("file_name")
    for character in "%+/\0":
        escaped_name = F.replace(
            escaped_name, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    segmented_name = F.regexp_replace(escaped_name, "(?s)(.{50})(?=.)", "$1/~")
    return F.concat_ws("~", F.unix_micros("downloaded_at"), "export_id", segmented_name)
