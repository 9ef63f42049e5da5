"""Schemas of the two billing tables: columns, primary keys, defaults and reporting dimensions."""

from dataclasses import dataclass

CACHE_HIT = "input_cache_hit_tokens"
CACHE_MISS = "input_cache_miss_tokens"
OUTPUT_TOKENS = "output_tokens"
REQUEST_COUNT = "request_count"
CACHE_TYPES = (CACHE_HIT, CACHE_MISS)
TOKEN_TYPE_SUFFIX = "_tokens"

# The finest grain at which cost and usage can be joined.
BILLING_DAY = ("user_id", "utc_date", "model")


@dataclass(frozen=True)
class TableSpec:
    """Specification of a billing table. Every column is a string, stored exactly as the provider exported it.

    Attributes:
        name: the table's name in a store.
        kind: the filename prefix of its source exports, as in `cost-2026-05.csv`.
        columns: its public columns, in order.
        key: the primary key columns; a newer row with the same key replaces the entire existing row.
        required: fields that must be present in a record, but may be blank.
        blank_if_absent: fields stored as '' when missing from a record.
        null_if_blank: fields stored as null when blank in a record.
        measure: the column that reports sum.
        unit: the column holding the measure's unit; measures must never be summed across units.
        filters: the columns that reports can be filtered on, besides the date.
        listing_order: the sort columns within each day of a listing; they guarantee a deterministic order.
    """

    name: str
    kind: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    blank_if_absent: tuple[str, ...]
    null_if_blank: tuple[str, ...]
    measure: str
    unit: str
    filters: tuple[str, ...]
    listing_order: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The public columns as a Spark DDL schema string."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def owner(self) -> tuple[str, ...]:
        """The key columns that identify a row's owner.

        The cardinality of the other key columns is bounded by the calendar and the product catalogue.
        """
        return tuple(
            column for column in self.key if column in ("user_id", "api_key_name")
        )

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(column for column in self.columns if column not in self.key)


COST = TableSpec(
    name="usage_cost",
    kind="cost",
    columns=("user_id", "utc_date", "model", "wallet_type", "cost", "currency"),
    key=("user_id", "utc_date", "model", "wallet_type"),
    required=("user_id", "utc_date", "model", "wallet_type"),
    blank_if_absent=("cost", "currency"),
    null_if_blank=(),
    measure="cost",
    unit="currency",
    filters=("user_id", "model", "currency"),
    listing_order=("model", "user_id", "wallet_type"),
)

AMOUNT = TableSpec(
    name="usage_amount",
    kind="amount",
    columns=(
        "user_id",
        "utc_date",
        "model",
        "api_key_name",
        "api_key",
        "type",
        "price",
        "amount",
    ),
    key=("user_id", "utc_date", "model", "api_key_name", "type"),
    required=("user_id", "utc_date", "model"),
    blank_if_absent=("api_key_name", "type"),
    null_if_blank=("price", "amount"),
    measure="amount",
    unit="type",
    filters=("user_id", "model", "api_key_name", "type"),
    listing_order=("type", "user_id", "model", "api_key_name"),
)

TABLES = (COST, AMOUNT)
