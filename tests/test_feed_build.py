"""Test the pipeline from feed response files to reports against a hand-computed example."""

import json
from dataclasses import replace

import pytest

from lapledger.functions.ranked_lists import (
    encode_entries,
    encoded_size_bytes,
    fits_size_limit,
)
from lapledger.plans.feeds.queries import (
    scan_position_responses,
)
from lapledger.plans.feeds.records import Feeds
from lapledger.sources.downloads import read_folder
from tests.compare import collect_sorted_rows
from tests.examples import RESPONSES
from tests.tables import write_files


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("responses"), RESPONSES)


@pytest.fixture(scope="module")
def feeds(spark, folder):
    return Feeds.from_downloads(read_folder(spark, folder))


def parse_driver_lists(meetings_df, column):
    texts = [
        text for _, text in collect_sorted_rows(meetings_df.select("race_id", column))
    ]
    return [
        [entry and entry["driver_id"] for entry in json.loads(text)] for text in texts
    ]


def test_truncated_response_is_counted_and_skipped(spark, folder, caplog):
    with caplog.at_level("INFO", "lapledger"):
        Feeds.from_downloads(read_folder(spark, folder))
        keys = scan_position_responses(spark, folder).select("request_key").distinct()
    assert caplog.messages == ["skipped 0 failed and 1 unreadable response(s)"] * 2
    assert collect_sorted_rows(keys) == [("2",), ("3",), ("4",), ("5",), ("6",)]


def test_encoded_size_bytes_matches_json_length(spark):
    ranked_lists = [[], [(1, 7, None)], [(2, -7, 10), (3, 2**40, None), (900, 0, 1)]]
    entry_type = "struct<position: bigint, driver_id: bigint, constructor_id: bigint>"
    lists_df = spark.createDataFrame(
        [(entries,) for entries in ranked_lists], f"list array<{entry_type}>"
    )
    encoded_df = lists_df.select(
        "list", encode_entries("list"), encoded_size_bytes("list")
    )
    for entries, text, size in encoded_df.collect():
        slots = enumerate(json.loads(text), 1)
        assert [position for position, entry in slots if entry] == [
            entry["position"] for entry in entries
        ]
        assert size == len(text)


def test_size_limit_is_inclusive(spark):
    # This entry takes 19 bytes including brackets; each preceding null placeholder adds five.
    max_position = (2**30 - 19) // 5 + 1
    entry_expr = "named_struct('position', id, 'driver_id', 123L, 'constructor_id', bigint(NULL))"
    lists_df = spark.range(max_position, max_position + 2).selectExpr(
        f"array({entry_expr}) AS list"
    )
    sizes = collect_sorted_rows(
        lists_df.select(encoded_size_bytes("list"), fits_size_limit("list"))
    )
    assert sizes == [(2**30, True), (2**30 + 5, False)]
