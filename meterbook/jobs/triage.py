"""Run individual import steps in isolation, writing valid and quarantined rows separately."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.analytics.corrections import mark_withdrawn_rows, withdrawn_totals
from meterbook.operators.export_csv import read_export_csv
from meterbook.operators.records import validate_files
from meterbook.plans.groups import Groups
from meterbook.plans.workspace import materialize, write_and_read
from meterbook.schema import TableSpec
from meterbook.sources.archives import expand_archives


class QuarantineResult(NamedTuple):
    """The valid and quarantined rows from an import step. Quarantined rows include a `problem` column."""

    passed: DataFrame
    set_aside: DataFrame


def unpack_archives(downloads: DataFrame, output_dir: str) -> QuarantineResult:
    """Write one row per archive member with its binary content, and quarantine corrupt archives."""
    return _write_by_outcome(expand_archives(downloads), output_dir)


def parse_csv_downloads(downloads: DataFrame, output_dir: str) -> QuarantineResult:
    """Write the parsed fields of standalone CSV downloads, and quarantine unparsable files."""
    return _write_by_outcome(read_export_csv(downloads), output_dir)


def validate_and_quarantine_files(
    records: DataFrame, spec: TableSpec, output_dir: str
) -> tuple[DataFrame, QuarantineResult]:
    """Write per-file validation results and quarantine records of rejected files. Accepted records are not copied."""
    validation_results = write_and_read(
        validate_files(records, spec), f"{output_dir}/verdicts"
    )
    rejected_files = validation_results.where("NOT accepted").selectExpr(
        "file_id",
        "concat('record ', first_bad_record, ' lacks ', missing_field) AS problem",
    )
    file_groups = Groups.of(records, ["file_id"])
    quarantined = write_and_read(
        file_groups.join(records, rejected_files), f"{output_dir}/set_aside"
    )
    return validation_results, QuarantineResult(
        file_groups.join(records, rejected_files, "left_anti"), quarantined
    )


def audit_withdrawn_rows(
    records: DataFrame, stored_rows: DataFrame, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Write rows missing from their month's latest export for review, and return their totals."""
    flagged = materialize(
        mark_withdrawn_rows(records, stored_rows, spec), "audited-rows"
    )
    flagged.where("is_withdrawn").drop("is_withdrawn").write.parquet(output_dir)
    return withdrawn_totals(flagged, spec)


def _write_by_outcome(df: DataFrame, output_dir: str) -> QuarantineResult:
    outcome = F.expr("if(problem IS NULL, 'passed', 'set_aside')")
    written = write_and_read(
        df.withColumn("outcome", outcome), output_dir, partitioned_by="outcome"
    )
    return QuarantineResult(
        passed=written.where("outcome = 'passed'").drop("outcome", "problem"),
        set_aside=written.where("outcome = 'set_aside'").drop("outcome"),
    )
