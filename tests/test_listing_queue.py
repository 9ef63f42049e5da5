"""Tests for sharing computation across requests for the same listing. All accounts are synthetic."""

import random
import re
from itertools import product

import pytest

from meterbook.operators import request_queue
from meterbook.schema import AMOUNT
from tests.support import assert_rows, make_df, get_query_plan, settings


def make_request(
    request_id,
    first=None,
    last=None,
    user=None,
    model=None,
    kind=None,
    limit=None,
    offset=None,
):
    paging = (None if value is None else str(value) for value in (limit, offset))
    return (
        request_id,
        "/amount",
        first,
        last,
        None,
        user,
        model,
        None,
        None,
        kind,
        None,
        *paging,
    )


def make_usage_row(day, user="u1", model="m", kind="t"):
    return (user, day, model, "prod", None, kind, None, "1")


def may_date(day):
    return f"2026-05-{day:02}"


def answer_amount_listings(spark, requests, rows):
    tables = make_df(spark, "report_requests", requests), make_df(
        spark, AMOUNT.name, rows
    )
    return request_queue.answer_listings(*tables, AMOUNT)


@pytest.fixture(params=["short queue", "long queue"])
def any_queue_length(request, spark):
    no_broadcast_conf = {
        request_queue.BROADCAST_REQUEST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "long queue" else {}):
        yield


def test_pages_of_same_listing_share_aggregates_and_one_shuffle(spark, monkeypatch):
    join_calls = []
    original_join = request_queue._meet
    materialized = {}
    original_materialize = request_queue.materialize
    monkeypatch.setattr(
        request_queue,
        "_meet",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    monkeypatch.setattr(
        request_queue,
        "materialize",
        lambda df, label: original_materialize(
            materialized.setdefault(label, df), label
        ),
    )
    requests = [
        make_request(
            request_id,
            may_date(11),
            may_date(20),
            "u1",
            "m",
            limit=2,
            offset=request_id,
        )
        for request_id in range(5)
    ]
    rows = [
        make_usage_row(may_date(day), model=model)
        for day in range(1, 31)
        for model in ("m", "other")
    ]
    pages = answer_amount_listings(spark, requests, rows).select(
        "request_id", "row_no", "utc_date"
    )
    assert_rows(
        pages,
        [
            (request_id, request_id + i, may_date(21 - request_id - i))
            for request_id in range(5)
            for i in (1, 2)
        ],
    )

    listings, aggregates, *_ = join_calls[0]
    assert (
        listings.count(),
        aggregates.count(),
        materialized["page-rows"].count(),
    ) == (1, 10, 6)
    assert not re.search(
        r"hashpartitioning\(question#\d+, \d",
        get_query_plan(materialized["page-overlaps"]),
    )


def test_pages_match_sorted_list_slices_for_random_filters_and_offsets(
    spark, any_queue_length
):
    rng = random.Random(1)
    users = [f"u{i}" for i in range(30)]
    days = [may_date(day) for day in range(1, 15)]
    rows = rng.sample(
        [make_usage_row(*key) for key in product(days[2:-2], users, "mn", "st")], 900
    )
    rows.sort(key=lambda row: (-days.index(row[1]), row[5], row[0], row[2]))
    requests, expected = [], []
    for request_id in range(300):
        date_from, date_to = (rng.choice([None, rng.choice(days)]) for _ in range(2))
        user, model, usage_type = (
            rng.choice([None, None, "u1", "nobody"]),
            rng.choice([None, "m"]),
            rng.choice([None, "t"]),
        )
        limit, offset = rng.choice([1, 3, 50, 500]), rng.choice(
            [0, 1, rng.randrange(30), rng.randrange(900)]
        )
        requests.append(
            make_request(
                request_id, date_from, date_to, user, model, usage_type, limit, offset
            )
        )
        in_range = (
            row
            for row in rows
            if (date_from or row[1]) <= row[1] <= (date_to or row[1])
        )
        matches = [
            row
            for row in in_range
            if {user, model, usage_type} <= {None, row[0], row[2], row[5]}
        ]
        expected += [
            (request_id, row_no, *row)
            for row_no, row in enumerate(matches[offset : offset + limit], offset + 1)
        ]
    assert_rows(answer_amount_listings(spark, requests, rows), expected)


def test_page_can_overlap_only_first_or_last_row_of_section(spark):
    rows = [
        make_usage_row(may_date(day), user)
        for day in range(1, 10)
        for user in ("u1", "u2")
    ]
    requests = [make_request(1, limit=1, offset=1), make_request(2, limit=1, offset=6)]
    requests.append(make_request(3, last=may_date(3), limit=2, offset=1))
    pages = answer_amount_listings(spark, requests, rows).select(
        "request_id", "row_no", "utc_date", "user_id"
    )
    assert_rows(
        pages,
        [
            (1, 2, may_date(9), "u2"),
            (2, 7, may_date(6), "u1"),
            (3, 2, may_date(3), "u2"),
            (3, 3, may_date(2), "u1"),
        ],
    )


def test_row_numbering_handles_nulls_and_duplicates(spark, any_queue_length):
    rows = [
        make_usage_row(None),
        make_usage_row(may_date(3), kind=None),
        make_usage_row(may_date(3), model=None),
        make_usage_row(may_date(2)),
        make_usage_row(may_date(2)),
        make_usage_row(""),
    ]
    requests = [
        make_request(1, user="u1", model="m"),
        *[make_request(2, may_date(2), may_date(2), offset=1)] * 2,
        make_request(2, may_date(3)),
    ]
    expected_request_1 = [
        (1, 2, may_date(3)),
        (1, 3, may_date(2)),
        (1, 4, may_date(2)),
        (1, 5, ""),
    ]
    expected_request_2 = [(2, 2, may_date(2)), (2, 2, may_date(2)), (2, 2, may_date(3))]
    assert_rows(
        answer_amount_listings(spark, requests, rows).select(
            "request_id", "row_no", "utc_date"
        ),
        expected_request_1 + expected_request_2,
    )
