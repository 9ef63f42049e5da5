"""Simple, unoptimized reference importer that processes one download and one character at a time."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterable

from meterbook.schema import AMOUNT, COST, TABLES, TableSpec

Entry = tuple[str, tuple, bytes]


class InvalidFileError(Exception):
    pass


def kind_of(name: str) -> str | None:
    match = re.fullmatch(
        r"(cost|amount)-.+\.csv", name, re.IGNORECASE | re.DOTALL | re.ASCII
    )
    return match and match[1].lower()


def unzip(content: bytes) -> list[Entry] | None:
    """Return (name, modification time, bytes) for each file entry, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (info.orig_filename, info.date_time, archive.read(info))
            for info in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return None
    return [entry for entry in entries if not entry[0].endswith("/")]


def choose_root(archive_name: str, entries: list[Entry]) -> tuple[str, str | None]:
    paths = [(_split_path(name), mtime) for name, mtime, _ in entries]
    folders = {
        "".join(parts[:-1])
        for parts, _ in paths
        if len(parts) <= 2 and kind_of(parts[-1]) == "cost"
    }
    if archive_name[:-4] in folders:
        return "namesake", archive_name[:-4]
    if "" in folders:
        return "top", ""
    if not folders:
        return "none", None
    return "newest", max(
        sorted(folders),
        key=lambda folder: max(t for p, t in paths if p[:-1][:1] == [folder]),
    )


def read_root_files(archive_name: str, content: bytes) -> dict[str, bytes] | None:
    """Return the files directly under the archive's selected root, or None if the archive is invalid."""
    entries = unzip(content)
    if entries is None or any(".." in name for name, _, _ in entries):
        return None
    root = choose_root(archive_name, entries)[1]
    if root is None:
        return None
    return {
        _split_path(name)[-1]: data
        for name, _, data in entries
        if _split_path(name)[:-1] == ([root] if root else [])
    }


def split_csv(text: str) -> list[list[str]]:
    records = []
    fields = []
    value = ""
    state = "before"
    for token in re.findall(r"\r\n|.", text.removesuffix("\r") + "\n", re.DOTALL):
        if state == "quoted":
            state, value = (
                ("quote seen", value) if token == '"' else (state, value + token)
            )
        elif token == '"':
            if state not in ("before", "quote seen"):
                raise InvalidFileError
            state, value = "quoted", value + '"' if state == "quote seen" else ""
        elif token in (",", "\n", "\r\n"):
            is_blank_line = (
                not fields and state in ("before", "plain") and not value.strip()
            )
            fields.append(value.strip(" \t") if state == "plain" else value)
            if token != ",":
                records += [] if is_blank_line else [fields]
                fields = []
            state, value = "before", ""
        elif token in " \t" and state != "plain":
            state = "after" if state == "quote seen" else state
        elif state in ("before", "plain"):
            state, value = "plain", value + token
        else:
            raise InvalidFileError
    if state == "quoted":
        raise InvalidFileError
    return records


def read_csv(content: bytes) -> list[dict[str, str]]:
    header, *records = split_csv(content.decode("utf-8-sig", "replace")) or [[]]
    return [dict(zip(map(str.strip, header), record)) for record in records]


def import_all(
    downloads: Iterable[tuple], existing_tables: dict[TableSpec, list[tuple]]
) -> tuple[list[tuple], dict[TableSpec, list[tuple]]]:
    """Return (export_id, status, cost_rows, amount_rows) for each download, and the tables after the import."""
    tables = {spec: list(existing_tables.get(spec, [])) for spec in TABLES}
    report = []
    for export_id, _, name, _, content in sorted(
        downloads, key=lambda download: (download[3], download[0])
    ):
        counts_before = [len(tables[spec]) for spec in TABLES]
        status = _import_one(name, content, tables)
        report.append(
            (
                export_id,
                status,
                *(
                    len(tables[spec]) - count
                    for spec, count in zip(TABLES, counts_before)
                ),
            )
        )
    return report, {spec: _last_per_key(spec, rows) for spec, rows in tables.items()}


def _import_one(name: str, content: bytes, tables: dict[TableSpec, list[tuple]]) -> str:
    is_archive = name.lower().endswith(".zip")
    if not is_archive and not name.lower().endswith(".csv"):
        return "skipped"
    files = (
        read_root_files(name, content)
        if is_archive
        else kind_of(name) and {name: content}
    )
    if not files:
        return "rejected"
    row_count = 0
    for file_name in sorted(filter(kind_of, files)):
        spec = COST if kind_of(file_name) == "cost" else AMOUNT
        try:
            rows = [
                _to_stored_row(spec, record) for record in read_csv(files[file_name])
            ]
        except (InvalidFileError, KeyError):
            return "failed"
        tables[spec] += rows
        row_count += len(rows)
    return "rejected" if is_archive and not row_count else "imported"


def _to_stored_row(spec: TableSpec, record: dict[str, str]) -> tuple:
    common_fields = record["user_id"], record["utc_date"], record["model"]
    if spec is COST:
        return (
            *common_fields,
            record["wallet_type"],
            record.get("cost", ""),
            record.get("currency", ""),
        )
    dimensions = (
        record.get("api_key_name", ""),
        record.get("api_key"),
        record.get("type", ""),
    )
    return (
        *common_fields,
        *dimensions,
        record.get("price") or None,
        record.get("amount") or None,
    )


def _last_per_key(spec: TableSpec, rows: list[tuple]) -> list[tuple]:
    return list(
        {
            tuple(row[spec.columns.index(column)] for column in spec.key): row
            for row in rows
        }.values()
    )


def _split_path(name: str) -> list[str]:
    return name.replace("\\", "/").lstrip("/").split("/")
