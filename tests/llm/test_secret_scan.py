"""All credentials in this module are fake."""

import hashlib
import re

from pyspark.sql import functions as F

from meterbook.llm.queries import document_secrets
from meterbook.llm.secret_scan import find_secrets, with_secret_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, records
from tests.support import assert_rows, make_df, get_query_plan, read_table, sample_dir

SCHEMA = "doc_id bigint, owner string, repository string, text string"
HEX = "9f3a6c01d7e85b42c8a1"
ACCESS = "AKIAQ7R2M9X4T6B1ZK"
OPAQUE = "ghp_q8Zr3LmT0vXw5NcB7yKd2Hs"
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_base_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regex_search(spark, any_lookup_size):
    texts = [
        f'😀é Token = "{HEX}" and {ACCESS}{ACCESS}\n{HEX}',
        f"token=secret='{HEX[:13]}' PASSWD:short api_key\": '{HEX[:12]}' toKen={HEX[:15]}",
        f"{ACCESS[:17]} {HEX[:15]} {HEX.upper()}",
        f"{HEX} " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, None, None, text) for doc_id, text in enumerate(texts)]
    rows += [
        rows[0],
        (0, "other", "r", texts[0]),
        (0, None, None, texts[1]),
        (None, None, None, HEX),
    ]
    docs = make_df(spark, SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("document", "spans", "found")}
    )
    scanned_rows = records(
        with_secret_spans(docs, find_secrets(docs, "owner", "repository"))
    )
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secret_spans"]
            if span["kind"] != "live"
        ]
        assert spans == find_base_spans(row["text"])


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    repos_by_secret = {
        HEX: ["ann/a", "ann/b", "ann/b", "ann/c"],
        ACCESS: ["ann/a", "bob/a", "cy/a"],
        HEX[::-1]: ["ann/a", "bob/a"],
        "secret=aaaaaaaa1111": ["ann/a"],
        "secret=my_example_Key93": ["ann/a"],
        OPAQUE: ["cy/a"],
        OPAQUE[::-1]: ["ann/a", "bob/a", "cy/a"],
    }
    rows = [
        (doc_id, *repo.split("/"), text)
        for doc_id, text in enumerate(repos_by_secret)
        for repo in repos_by_secret[text]
    ]
    docs = make_df(spark, SCHEMA, rows)
    secrets = find_secrets(docs, "owner", "repository")
    assert_rows(
        secrets.select("document.id", "kind", "n_owners", "n_repositories", "verdict"),
        [
            (0, "hex", 1, 3, "live"),
            (1, "access", 3, 3, "example"),
            (2, "hex", 2, 2, "shared"),
            (3, "assign", 1, 1, "weak"),
            (4, "assign", 1, 1, "example"),
            (5, "opaque", 1, 1, "live"),
            (6, "opaque", 3, 3, "example"),
        ],
    )
    span_kinds = (
        with_secret_spans(docs, secrets)
        .select("doc_id", F.array_join("secret_spans.kind", " "))
        .distinct()
    )
    assert_rows(
        span_kinds,
        enumerate(["hex live", "access", "hex", "assign", "assign", "live", ""]),
    )
    assert HEX not in str(records(secrets)) and "Python" not in get_query_plan(secrets)


def test_empty_input_has_no_secrets(spark):
    docs = make_df(spark, SCHEMA, [])
    assert (
        with_secret_spans(docs, find_secrets(docs, "owner", "repository")).count() == 0
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'😀 Token = "{HEX}"', f"passwd:short my_api_key={ACCESS}", None]
    docs = make_df(
        spark,
        "doc_id bigint, source string, text string",
        [(n, "ann", text) for n, text in enumerate(texts)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = ["assign:2:31,hex:11:31", "assign:16:42,access:24:42", ""]
    live_spans = [",live:11:31", ",live:24:42", ""]
    assert_rows(
        document_secrets(spark, str(tmp_path)).select("doc_id", "base_sha256", "spans"),
        [
            (
                n,
                hashlib.sha256(base_spans[n].encode()).hexdigest(),
                base_spans[n] + live_spans[n],
            )
            for n in range(3)
        ],
    )


def test_sample_corpus_matches_reference_regex_search(spark):
    def summarize_spans(text):
        spans = find_base_spans(text, whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pattern_spec[0] for span in spans)
            for pattern_spec in BASE_PATTERNS
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result = document_secrets(spark, sample_dir("sf0.01"))
    expected = [
        (row[0], *summarize_spans(row[1]))
        for row in read_table(sample_dir("sf0.01"), "documents")
    ]
    assert_rows(
        result.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )
