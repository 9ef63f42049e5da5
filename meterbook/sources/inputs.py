"""Batch and streaming readers, with fixed schemas, for the Parquet inputs located alongside the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterbook.schema import AMOUNT, COST, TableSpec


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or folder named `<name>.parquet` in a data folder."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a stream that processes each existing or new file once, regardless of age."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(self.schema).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
        )
        # The streaming source rejects a plain path to a single file, but accepts a glob matching a file or folder.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


_RECORD_ORIGIN_DDL = "record_id bigint, file_id bigint, downloaded_at timestamp"

EXPORT_FILES = InputTable(
    "export_files",
    "export_id bigint, user_id string, file_name string, downloaded_at timestamp, content binary",
)
COST_RECORDS = InputTable("cost_records", f"{_RECORD_ORIGIN_DDL}, {COST.ddl}")
AMOUNT_RECORDS = InputTable("amount_records", f"{_RECORD_ORIGIN_DDL}, {AMOUNT.ddl}")
BALANCE_RESPONSES = InputTable(
    "balance_responses",
    "response_id bigint, user_id string, fetched_at timestamp, http_status int, body string",
)
REPORT_REQUESTS = InputTable(
    "report_requests",
    "request_id bigint, route string, date_from string, date_to string, utc_date string, user_id string, "
    "model string, currency string, api_key_name string, type string, group_by string, "
    "page_limit string, page_offset string",
)
MISUSE_TICKETS = InputTable(
    "misuse_tickets",
    "ticket_id bigint, user_id string, api_key_name string, utc_date string, opened_at timestamp, outcome string",
)

RECORDS: dict[TableSpec, InputTable] = {COST: COST_RECORDS, AMOUNT: AMOUNT_RECORDS}
