"""URL filtering with a small set of host and path rules, followed by a blocklist of any size.

The blocklist is summarized in a size-bounded blocked Bloom filter that is broadcast to every executor. Pages
that it rules out, nearly all of them, are never shuffled. Only possible hits go on to an exact hash join with
the blocklist, which removes the false positives.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.evaluation import prevent_filter_pushdown
from meterbook.llm.frames import materialize, unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"

# A URL sets one bit in each of the eight 64-bit words of one block, so a membership test needs one lookup.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the URLs of a host and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add host, path, rule, listed and verdict to every page, replacing columns of those names.

    The longest matching rule takes precedence, and blocking rules win ties. If no rule matches, a page is
    blocked if and only if it is `listed`, that is, its `canonical_url` equals that of a `url` in `blocklist`.

    The host follows the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased, and the path follows it
    up to `?` or `#`. Both are empty for a null URL or one without `://`. Null and blank URLs are never listed.
    Duplicate pages are preserved, blocklist entries are deduplicated, and either table may be empty.

    Args:
        bits_per_url: Bloom filter bits per blocklist entry. At 16, the false positive rate is about 0.1%.
        max_filter_bytes: size limit for the broadcast filter. A more saturated filter sends more pages to the
            exact join, but does not change any verdict.
    """
    entries = blocklist.select(
        prevent_filter_pushdown(canonical_url(F.col("url"))).alias("canonical")
    )
    entries = materialize(entries.where("canonical <> ''").distinct(), "blocklist")
    num_blocks = max(
        min(entries.count() * bits_per_url // 8, max_filter_bytes) // _BLOCK_BYTES, 1
    )

    df = wrap_rows(pages, url=F.col(url_column)).withColumn(
        "canonical", prevent_filter_pushdown(canonical_url(F.col("url")))
    )
    probed = with_possible_hits(df, build_bloom_filter(entries, num_blocks), num_blocks)
    lookup = entries.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = probed.where("possible_hit").join(lookup, "canonical", "left")
    classified = joined.unionByName(
        probed.where("NOT possible_hit"), allowMissingColumns=True
    )

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    classified = classified.withColumns(
        {"host": host, "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)}
    )
    classified = classified.withColumn(
        "rule", _best_matching_rule(rules, F.col("host"), F.col("path"))
    )
    is_listed = F.isnotnull("listed")
    verdict = F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    return unwrap_rows(
        classified,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=verdict,
        listed=is_listed,
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to the canonical form host/path?query.

    Strips the scheme, credentials, default ports, `www.`, fragment and tracking parameters. The host is
    lowercased, empty and dot path segments are resolved, escapes are normalized and parameters are sorted.
    """
    address = F.regexp_replace(
        F.btrim(url, F.lit(string.whitespace)),
        r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?//|#.*",
        "",
    )
    authority = F.lower(F.regexp_extract(address, "^[^/?]*", 0))
    host = F.regexp_replace(authority, r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")

    def resolve_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), path)
            .when(segment == "..", F.regexp_replace(path, r"/[^/]*\z", ""))
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    segments = F.split(
        _normalise_escapes(F.regexp_extract(address, "^[^/?]*([^?]*)", 1)), "/"
    )
    params = F.split(
        _normalise_escapes(F.regexp_extract(address, r"(?s)\?(.*)", 1)), "&"
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat(host, F.aggregate(segments, F.lit(""), resolve_segment)), query
    )


def build_bloom_filter(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over `canonical`: one (block, words) row per non-empty block, at most `num_blocks`."""
    words = F.array(*(F.bit_or(mask) for mask in _bits()))
    return entries.groupBy(_block_index(num_blocks).alias("block")).agg(
        words.alias("words")
    )


def with_possible_hits(
    df: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `possible_hit`, which is true for every `canonical` in the filter and for false positives."""
    all_bits_set = reduce(
        and_,
        (F.col("words")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_bits())),
    )
    probed = df.withColumn("block", _block_index(num_blocks)).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    return probed.withColumn(
        "possible_hit", F.coalesce(all_bits_set, F.lit(False))
    ).drop("block", "words")


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(num_blocks))


def _bits() -> list[Column]:
    """Return a single-bit mask for each word of a URL's block, each selected by six bits of a second hash."""
    return [
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(canonical, 1), {6 * word_index}) & 63))"
        )
        for word_index in range(_WORDS_PER_BLOCK)
    ]


def _normalise_escapes(text: Column) -> Column:
    """Decode percent escapes of letters, digits and `-._~`, and uppercase all other escapes."""

    def normalize_part(part: Column) -> Column:
        hex_code = F.upper(F.substr(part, F.lit(2), F.lit(2)))
        rest = F.substr(part, F.lit(4))
        is_unreserved = part.rlike("(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)")
        return (
            F.when(is_unreserved, F.concat(F.unhex(hex_code).cast("string"), rest))
            .when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(F.lit("%"), hex_code, rest))
            .otherwise(part)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_part), "")


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return a (name, verdict) struct for the highest-priority matching rule, or null if none matches."""
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in rules_by_priority
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
