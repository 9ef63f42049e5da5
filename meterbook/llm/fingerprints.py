"""I-Match fingerprints, which ignore word order and one-off words such as typos.

The method is from Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002),
with the lexicon randomisation of Kolcz et al. (2004). The lexicon's band contains the terms with mid-range inverse
document frequency (IDF). A text's distinct in-band terms are sorted and hashed, once for the full band and once
for each of several random subsets, so an edit changes only the signatures of the subsets that it affects.

Those signatures ignore stop words, but a very large group of near duplicates makes its own terms as frequent as
stop words. Additional "open" subsets are therefore sampled from the band and all more frequent terms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    Lists,
    slice_batches,
    random_keys,
    concat_ranges,
    splitmix64,
    text_slices,
)
from meterbook.llm.frames import (
    broadcast_bytes,
    broadcast_if_small,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from meterbook.llm.words import Words

# Fraction of the lexicon sampled for each signature. Large subsets tolerate an edit of a term or two and are
# safe as join keys. Small subsets score heavier edits, with each fraction suited to a different text length.
_BAND_SHARES = (
    (1.0,) + (2 / 3,) * 3 + (1 / 32,) * 12 + (1 / 128,) * 12 + (1 / 512,) * 12
)
_OPEN_SHARES = (1 / 8,) * 16 + (1 / 32,) * 16 + (1 / 128,) * 16 + (1 / 512,) * 16
LEXICON_SHARES = _BAND_SHARES + _OPEN_SHARES

_TERMS_PER_COUNT = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their document frequencies, excluding terms too rare for the IDF band.

    `terms` has one (term, documents, in_band) row per term. `head` is sent to every task: a sorted array of the most
    frequent terms that fit within the broadcast limit, which cover nearly all of any text. `tail` holds the
    remaining terms, or is None if there are none.
    """

    terms: DataFrame
    head: np.ndarray
    head_in_band: np.ndarray
    tail: DataFrame | None

    @classmethod
    def of(cls, terms: DataFrame) -> "Lexicon":
        """Build a lexicon from materialized `terms`. Retain them: comparable fingerprints require the same terms."""
        freq_bucket = F.floor(4 * F.log2("documents"))
        buckets = sorted(terms.groupBy(freq_bucket).count().collect(), reverse=True)
        cutoff = sum(
            9 * size <= broadcast_bytes(terms.sparkSession)
            for size in accumulate(n for _, n in buckets)
        )
        in_head = freq_bucket > (buckets[cutoff][0] if cutoff < len(buckets) else -1)
        head = terms.where(in_head).select("term", "in_band").toArrow().sort_by("term")
        tail = (
            terms.where(~in_head).select("term", "in_band")
            if cutoff < len(buckets)
            else None
        )
        return cls(terms, head["term"].to_numpy(), head["in_band"].to_numpy(), tail)


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = (0.2, 0.85),
    text_column: str = "text",
) -> Lexicon:
    """Compute document frequencies over the full texts and flag terms whose normalised IDF is within `idf_band`.

    A term is a lowercased run of letters and digits. For a term in d of N distinct texts, the normalised IDF is
    log(N / d) / log(N): 0 if it occurs in every text and 1 if it occurs in only one. Duplicate texts therefore have
    no effect. Null counts as one text, and fewer than two texts produce an empty lexicon.
    """

    def count_terms(batches):
        def aggregate_counts(terms: list[np.ndarray]) -> pa.RecordBatch:
            distinct, counts = np.unique(
                np.concatenate(terms).view(np.int64), return_counts=True
            )
            return pa.record_batch({"term": distinct, "documents": counts})

        buffer = []
        for batch in slice_batches(batches):
            buffer.append(_terms(batch["text"]).values)
            if sum(map(len, buffer)) >= _TERMS_PER_COUNT:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    texts, n_texts = _distinct_texts(docs.select(F.col(text_column).alias("text")))
    idf = 1 - F.try_divide(F.log("documents"), F.log(F.lit(float(n_texts))))
    counts = texts.mapInArrow(count_terms, "term bigint, documents bigint")
    counts = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    terms = counts.where(idf <= idf_band[1]).withColumn("in_band", idf >= idf_band[0])
    return Lexicon.of(materialize(terms, "lexicon"))


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    output_column: str = "fingerprint",
    fractions: Sequence[float] = LEXICON_SHARES,
    min_terms: int = 5,
    seed: int = 0,
    band_subsets: int = len(_BAND_SHARES),
) -> DataFrame:
    """Add the fingerprint of each full text as `output_column`, replacing any column of that name.

    A fingerprint is a colon-separated list of hex signatures, one per sampling fraction. A signature is empty if the
    text has no term in that subset. Null is treated as empty text, whose signatures are all empty. Identical texts
    always have identical fingerprints.

    The first `band_subsets` subsets are sampled from the IDF band. For these, a text with fewer than `min_terms`
    in-band terms falls back to all of its terms, so that short unrelated texts do not collide. The remaining subsets
    are open (no upper frequency limit) and do not depend on `min_terms`.

    No shuffle is needed unless the lexicon has a tail, which is joined to the texts' rare terms with the same result.
    """
    specs = list(zip(random_keys(seed, len(fractions)) | np.uint64(1), fractions))
    head = lexicon.head
    head_in_band = lexicon.head_in_band

    @F.arrow_udf("array<bigint>")
    def compute_signatures(
        texts: pa.Array, band_in_tail: pa.Array, common_in_tail: pa.Array
    ) -> pa.Array:
        band = head[head_in_band]
        common = head[~head_in_band]
        signatures = []
        for rows in text_slices(texts):
            terms = _terms(texts[rows])
            in_band, is_common = (
                _isin_sorted(terms, in_head)
                | _isin_sorted(terms, np.sort(Lists.from_arrow(in_tail[rows]).values))
                for in_head, in_tail in ((band, band_in_tail), (common, common_in_tail))
            )
            is_short = terms.where(in_band).sizes < min_terms
            band_terms, in_lexicon = (
                terms.where(in_band | np.repeat(is_short, terms.sizes)),
                in_band | is_common,
            )
            subsets = chain(
                (
                    band_terms.where(_is_sampled(band_terms, *spec))
                    for spec in specs[:band_subsets]
                ),
                _open_subsets(
                    terms.where(in_lexicon), is_common[in_lexicon], specs[band_subsets:]
                ),
            )
            signatures.append(
                np.column_stack(
                    [_signatures(subset, *spec) for subset, spec in zip(subsets, specs)]
                )
            )
        return Lists.of_sizes(
            np.concatenate(signatures).ravel(), np.full(len(texts), len(fractions))
        ).to_arrow()

    raw_signatures = compute_signatures("text", "band_in_tail", "common_in_tail")
    hex_signatures = F.transform(
        raw_signatures, lambda sig: F.when(sig == 0, "").otherwise(F.lower(F.hex(sig)))
    )
    df = _with_terms_in_tail(wrap_rows(docs, text=F.col(text_column)), lexicon)
    return unwrap_rows(df, **{output_column: F.array_join(hex_signatures, ":")})


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching signatures among those non-empty on either side, or 1 if all are empty."""
    matches = F.zip_with(
        F.split(left, ":"),
        F.split(right, ":"),
        lambda x, y: F.when(F.concat(x, y) != "", x == y),
    )
    compared = F.array_compact(matches)
    match_ratio = F.try_divide(
        F.size(F.array_remove(compared, False)), F.size(compared)
    )
    return F.coalesce(match_ratio, F.when(F.size(compared) == 0, 1.0))


def _terms(texts: pa.Array) -> Lists:
    return Words.of_letters_and_digits(pc.utf8_lower(texts)).hashes().sorted_distinct()


def _isin_sorted(terms: Lists, sorted_values: np.ndarray) -> np.ndarray:
    hashes = terms.values.view(np.int64)
    if not len(sorted_values):
        return np.zeros(len(hashes), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, hashes), mode="clip")
        == hashes
    )


def _is_sampled(terms: Lists, key: np.uint64, fraction: float) -> np.ndarray:
    return terms.values * key <= np.uint64(int(fraction * 2**64) - 1)


def _open_subsets(
    terms: Lists, is_common: np.ndarray, specs: Sequence[tuple[np.uint64, float]]
) -> Iterator[Lists]:
    """Yield the terms sampled for each subset. A lone common term is dropped, as unrelated texts share stop words."""
    for spec in specs:
        sample_mask = _is_sampled(terms, *spec)
        subset = terms.where(sample_mask)
        common = is_common[sample_mask]
        yield subset.where(
            ~common | np.repeat(subset.where(common).sizes > 1, subset.sizes)
        )


def _signatures(subset: Lists, key: np.uint64, fraction: float) -> np.ndarray:
    """Hash each text's sorted terms in a subset, returning 0 for texts that have none."""
    positions = concat_ranges(0, subset.sizes).view(np.uint64)
    hashes = Lists(splitmix64((subset.values ^ key) + positions), subset.bounds).sums()
    # Small subsets are only compared pairwise, so 32 bits are enough.
    return hashes if fraction > 0.5 else hashes >> 32


def _distinct_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only duplicates are shuffled, provided their digests are broadcast."""
    texts = texts.withColumn("digest", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")))
    digest_counts = materialize(texts.groupBy("digest").count(), "text-copies")
    dup_digests = broadcast_if_small(digest_counts.where("count > 1").select("digest"))
    unique, duplicates = (
        texts.join(dup_digests, "digest", how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct()), digest_counts.count()


def _with_terms_in_tail(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `band_in_tail` and `common_in_tail`, the terms of `text` in the lexicon's tail. Head terms skip the join."""
    if lexicon.tail is None:
        return df.withColumns(
            dict.fromkeys(
                ("band_in_tail", "common_in_tail"), F.array().cast("array<bigint>")
            )
        )
    head = lexicon.head

    @F.arrow_udf("array<bigint>")
    def extract_rare_terms(texts: pa.Array) -> pa.Array:
        chunks = (_terms(texts[rows]) for rows in text_slices(texts))
        return pa.concat_arrays(
            [terms.where(~_isin_sorted(terms, head)).to_arrow() for terms in chunks]
        )

    df = df.withColumn("digest", F.unhex(F.md5("text")))
    tail_terms = (
        df.select("digest", F.explode(extract_rare_terms("text")).alias("term"))
        # Terms of a heavily duplicated text count as rare, so deduplicate them to avoid hot join keys.
        .distinct()
        .join(lexicon.tail, "term")
        .groupBy("digest")
        .agg(
            F.expr("collect_set(term) FILTER (WHERE in_band) AS band_in_tail"),
            F.expr("collect_set(term) FILTER (WHERE NOT in_band) AS common_in_tail"),
        )
    )
    return df.join(
        broadcast_if_small(materialize(tail_terms, "terms-in-tail")), "digest", "left"
    )
