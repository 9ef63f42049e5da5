"""Storage for the cost table, the amount table and their import logs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import MissingStoreError
from meterbook.schema import TABLES, TableSpec
from meterbook.sources.filesystem import Location
from meterbook.store.table import VersionedTable

# Lineage columns. For each key, the row with the highest origin is kept regardless of arrival order, so imports
# can be safely repeated, resumed and reordered. Seed rows have a null origin and always rank lowest.
_ORIGIN_TYPES = {
    "downloaded_at": "timestamp",
    "source_id": "bigint",
    "source_file": "string",
    "line_no": "bigint",
}
ORIGIN_COLUMNS = tuple(_ORIGIN_TYPES)
_LOW_CARDINALITY_COLUMNS = ("api_key", "currency", "downloaded_at", "source_file")


class UsageStore:
    """The billing tables under one location.

    A table can be initialized from a seed: an externally created plain Parquet table, by default
    `<location>/<table name>.parquet`. Reads fall back to the seed until the first write, which
    copies the seed's rows into the table. The seed itself is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seeds: Mapping[TableSpec, str] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.seeds = {**_seed_paths(self.location), **(seeds or {})}

    @classmethod
    def seeded_from(
        cls, spark: SparkSession, location: str, seed_dir: str
    ) -> "UsageStore":
        """Return a store at `location` seeded from the plain Parquet tables in `seed_dir`."""
        return cls(spark, location, _seed_paths(seed_dir))

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return the versioned table for `spec`, whose schema includes the origin columns."""
        schema = ", ".join(
            [spec.ddl, *(f"{name} {type_}" for name, type_ in _ORIGIN_TYPES.items())]
        )
        path = f"{self.location}/{spec.name}"
        return VersionedTable(
            self.spark,
            path,
            schema,
            "utc_date",
            key=spec.key,
            recency=ORIGIN_COLUMNS,
            owner=spec.owner,
            shared=_LOW_CARDINALITY_COLUMNS,
        )

    def log(self, name: str, schema: str) -> VersionedTable:
        """Return an append-only table stored alongside the billing tables."""
        return VersionedTable(self.spark, f"{self.location}/{name}", schema)

    def pending_seed(self, spec: TableSpec) -> str | None:
        """Return the seed path if the seed exists and the table has not been written yet, otherwise None."""
        path = self.seeds[spec]
        return (
            path
            if Location(self.spark, path).exists() and not self.table(spec).exists()
            else None
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a snapshot of the table. Imports committed later are not visible in the returned DataFrame.

        Once the table has been written, its partition column follows the public columns.

        Raises:
            MissingStoreError: if the table has not been written and has no seed.
        """
        return self.read_with_origin(spec).drop(*ORIGIN_COLUMNS)

    def read_with_origin(self, spec: TableSpec) -> DataFrame:
        """Like `read`, but include the `ORIGIN_COLUMNS`."""
        if seed_path := self.pending_seed(spec):
            return _with_null_origin(
                self.spark.read.schema(spec.ddl).parquet(seed_path), spec
            )
        table = self.table(spec)
        if not table.exists():
            raise MissingStoreError(
                f"{self.location} has no {spec.name} table; import an export first."
            )
        return table.read_with_month()

    def create(self, spec: TableSpec, df: DataFrame) -> None:
        """Write the table's first version from `df`, which must have one row per key. Any seed is ignored."""
        self.table(spec).append(_with_null_origin(df, spec))

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        rewrite: bool = True,
        before_publish: Callable[[], object] = lambda: None,
    ) -> None:
        """Upsert normalized rows that include the `ORIGIN_COLUMNS`, creating the table if it does not exist.

        Args:
            rewrite: whether to rewrite the affected months immediately. Pass False for frequent small writes,
                so that the cost depends only on the size of `df` and merging is deferred to a later compaction.
            before_publish: called after the rows are written but before the commit. Raising aborts the commit.
        """
        table = self.table(spec)
        df = df.selectExpr(*spec.columns, *ORIGIN_COLUMNS)
        if self.pending_seed(spec):
            table.merge(df.unionByName(self.read_with_origin(spec)), before_publish)
        elif rewrite:
            table.merge(df, before_publish)
        else:
            with table.appending(table.latest_of(df)):
                before_publish()


def _with_null_origin(df: DataFrame, spec: TableSpec) -> DataFrame:
    null_origin_exprs = (
        f"cast(NULL AS {type_}) AS {name}" for name, type_ in _ORIGIN_TYPES.items()
    )
    return df.selectExpr(*spec.columns, *null_origin_exprs)


def _seed_paths(folder: str) -> dict[TableSpec, str]:
    return {spec: f"{folder}/{spec.name}.parquet" for spec in TABLES}
