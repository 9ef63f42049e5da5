"""Detect credentials in text, using corpus-wide owner counts to distinguish real ones from examples.

Regex matches are only candidates. A value shared by many unrelated owners was copied from documentation,
whereas a high-entropy value with a single owner is probably a real credential. Values are hashed immediately
after extraction, so plaintext values are never shuffled, staged or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.evaluation import prevent_filter_pushdown
from meterbook.llm.frames import (
    broadcast_if_small,
    row_key,
    materialize,
    unwrap_rows,
    wrap_rows,
)


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. Capture `group` must end each match of `pattern`, and is a candidate if it matches `shape`."""

    name: str
    pattern: str
    group: int = 0
    shape: str = ""


# Credential formats. Base pattern matches are always reported, regardless of their verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        ".{12}",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# Any long token with mixed case and digits. Prone to false positives, so only reported when classified as live.
OPAQUE_PATTERN = SecretPattern(
    "opaque",
    "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}",
    shape="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
)
SECRET_PATTERNS = (*BASE_PATTERNS, OPAQUE_PATTERN)

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
WEAK = "weak"

# Words and character sequences commonly used as placeholders for real credentials.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxxx|12345678|00000000"


def find_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    min_example_owners: int = 3,
    min_entropy: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full and return one row per candidate, with owner and repository counts and a verdict.

    The verdict is `example` if a value has at least `min_example_owners` owners or contains a placeholder,
    and `weak` if it has less than `min_entropy` bits per character or does not combine letters with either
    digits or mixed case. Any other value is `live` if it has one owner, regardless of repository count, and
    `shared` if it has several.

    Null text is treated as empty. Null owners count as one owner, and likewise for repositories. Rows with the
    same id and text are one document, attributed to all of their owners. Empty input produces no candidates.

    Returns:
        `document` (id and text hash), kind, start and end of the value (code points, end exclusive), value_sha256,
        n_owners, n_repositories, verdict and match_start, which for an assignment is the offset of its keyword.
    """
    matches = materialize(
        _find_matches(docs, owner_column, repository_column, id_column, text_column),
        "secret-matches",
    )
    ownership_counts = (
        matches.where("has_shape")
        .select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    running_window = (
        Window.partitionBy("document", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_with_offsets = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= min_example_owners) | F.col("is_placeholder"), EXAMPLE
        )
        .when((F.col("entropy") < min_entropy) | ~F.col("is_varied"), WEAK)
        .when(F.col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    return (
        matches_with_offsets.where("has_shape")
        .join(materialize(ownership_counts, "secret-spread"), "value_sha256")
        .withColumns({"start": F.col("end") - F.col("length"), "verdict": verdict})
        .select(
            "document",
            "kind",
            "start",
            "end",
            "value_sha256",
            "n_owners",
            "n_repositories",
            "verdict",
            (F.col("end") - F.col("match_length")).alias("match_start"),
        )
    )


def with_secret_spans(
    docs: DataFrame,
    secrets: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secret_spans` column from the output of `find_secrets`, replacing any existing column of that name.

    The column lists (start, end, kind, verdict) for each base pattern candidate, plus a span of kind `live` for
    each range containing a live credential of any kind. Spans are sorted by start, then by kind in
    `BASE_PATTERNS` order with `live` last. Texts with no spans get an empty array.

    By default, a span covers only the value. With `whole_matches`, base pattern spans cover the full regex match,
    so an assignment span starts at its keyword.
    """
    kinds = [*(rule.name for rule in BASE_PATTERNS), LIVE]
    base_kind = F.when(F.col("kind").isin(kinds), F.col("kind"))
    reported_kind = F.explode(
        F.array_compact(F.array(base_kind, F.when(F.col("verdict") == LIVE, LIVE)))
    )
    start = F.when(F.col("kind") == LIVE, F.col("start")).otherwise(
        F.col("match_start" if whole_matches else "start")
    )
    kind_order = F.array_position(F.lit(kinds), F.col("kind"))
    span = F.struct(
        start.alias("start"), kind_order.alias("order"), "end", "kind", "verdict"
    )
    spans = (
        secrets.withColumn("kind", reported_kind)
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )
    spans = spans.withColumn(
        "spans", F.transform(F.sort_array("spans"), lambda x: x.dropFields("order"))
    )
    spans = broadcast_if_small(materialize(spans, "secret-spans"))
    joined = wrap_rows(docs, document=row_key(id_column, text_column)).join(
        spans, "document", "left"
    )
    return unwrap_rows(joined, secret_spans=F.coalesce("spans", F.array()))


def _find_matches(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the leftmost non-overlapping matches of each pattern, with their index and value features.

    Spark's regex extraction functions do not return offsets, so each match stores `advance`, the distance from the
    previous match's end: its own length plus that of the preceding gap, found by splitting on the same pattern.
    """
    key_columns = {
        "document": row_key(id_column, text_column),
        "owner": F.col(owner_column),
        "repository": F.col(repository_column),
    }
    matches_by_rule = F.array(
        *(
            F.regexp_extract_all(text_column, F.lit(rule.pattern), 0)
            for rule in SECRET_PATTERNS
        )
    )
    scanned = docs.select(
        *(column.alias(name) for name, column in key_columns.items()),
        F.col(text_column).alias("text"),
        prevent_filter_pushdown(matches_by_rule).alias("found"),
    )

    def build_match_structs(rule: SecretPattern, matches: Column) -> Column:
        def to_struct(pair: Column, match_index: Column) -> Column:
            value = F.regexp_extract(pair["match"], rule.pattern, rule.group)
            return F.struct(
                F.lit(rule.name).alias("kind"),
                match_index.alias("number"),
                (F.length(pair["gap"]) + F.length(pair["match"])).alias("advance"),
                F.length(pair["match"]).alias("match_length"),
                value.rlike(rule.shape).alias("has_shape"),
                value.alias("value"),
            )

        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        pairs = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
        return F.when(F.size(matches) > 0, F.transform(pairs, to_struct))

    match_structs = F.array(
        *(
            build_match_structs(rule, F.col("found")[index])
            for index, rule in enumerate(SECRET_PATTERNS)
        )
    )
    value = F.col("value")
    features = {
        "length": F.length(value),
        "value_sha256": F.sha2(value, 256),
        "entropy": _entropy(value),
        "is_varied": value.rlike("^(?=.*[A-Za-z])(?=.*[0-9])|^(?=.*[a-z])(?=.+[A-Z])"),
        "is_placeholder": value.rlike(_PLACEHOLDER),
    }
    return (
        scanned.select(
            *key_columns, F.inline(F.flatten(F.array_compact(match_structs)))
        )
        .withColumns(features)
        .drop("value")
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a non-empty string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
