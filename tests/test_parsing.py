"""Tests for the text parsers against Python's standard library. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, explode, lit, struct, transform

from lapledger.functions import csv_text
from lapledger.functions.json_arrays import array_length, parse_object_array
from lapledger.functions.ranked_lists import ID_FIELDS, collect_ranked, encode_list
from lapledger.functions.timing import parse_timestamp, lap_time_ms
from lapledger.operators.rankings import list_entries
from tests.compare import collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, texts, expression):
    df = spark.range(1).select(
        explode(lit(list(texts)).cast("array<string>")).alias("text")
    )
    return df.select(expression).toArrow().column(0).to_pylist()


CELLS = st.text(alphabet='a ,"\n\r\\é#', max_size=5)
SHEETS = st.lists(st.lists(CELLS, min_size=1, max_size=4), max_size=5)


@few_examples
@given(
    sheets=st.lists(SHEETS, min_size=25, max_size=25),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip(spark, sheets, line_end):
    def to_csv(sheet):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(sheet)
        return buffer.getvalue()

    parsed = transform(csv_text.records("text"), csv_text.cells)
    expected = [[row for row in sheet if any(row)] for sheet in sheets]
    assert evaluate_expression(spark, map(to_csv, sheets), parsed) == expected


def test_large_csv_records_are_not_truncated(spark):
    row = ['say "hi", ' * 20_000, *["x"] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    assert evaluate_expression(
        spark, [buffer.getvalue()], csv_text.cells(csv_text.records("text")[0])
    ) == [row]


def test_accepts_only_a_single_well_formed_json_array(spark):
    lengths = {" [ ] ": 0, "[1,null,[2],{}]\n": 4}
    invalid = ["", "null", "{}", '"[]"', "[1", "[1,]"]
    invalid += ["[1] x", "[1][2]", "[1],[2]", "[1]]", "[1]}"]
    invalid += [
        "['a']",
        "[NaN]",
        "[01]",
        '[{"a":tru},{"a":2}]',
        "<html>[]</html>",
        None,
    ]
    invalid += ['[1],"more":2', '[1],"closed":true}', '[1],"items":[2]']
    invalid += [
        '[1]],"closed":true} junk',
        "[1]]}} junk",
        '[1]],"x":[[2]',
        '[1]],"arrays":[[2]',
    ]
    lengths |= dict.fromkeys(invalid)
    assert (
        dict(zip(lengths, evaluate_expression(spark, lengths, array_length("text"))))
        == lengths
    )
    sizes = evaluate_expression(
        spark, lengths, array_size(parse_object_array("text", "a int"))
    )
    assert dict(zip(lengths, sizes)) == lengths


def test_invalid_json_element_does_not_affect_other_elements(spark):
    elements = [
        {"n": 1},
        3,
        '{"n":2}',
        {"n": "3", "s": "{x"},
        {"n": 1.0},
        {"n": 2**31},
        {"n": [4]},
    ]
    (decoded,) = evaluate_expression(
        spark, [json.dumps(elements)], parse_object_array("text", "n int, s string")
    )
    null_fields = {"n": None, "s": None}
    assert decoded == [
        {"n": 1, "s": None},
        None,
        None,
        {"n": None, "s": "{x"},
        *[null_fields] * 3,
    ]


IDS = st.integers(-(2**63), 2**63 - 1)


@few_examples
@given(
    slots=st.dictionaries(
        st.integers(1, 99), st.tuples(IDS, st.none() | IDS), max_size=30
    )
)
def test_ranked_list_round_trip(spark, slots):
    entries = sorted((position, *ids) for position, ids in slots.items())
    entries_df = spark.createDataFrame(
        entries, "position int, driver_id long, constructor_id long"
    )
    ranked = collect_ranked(entries_df.position, struct(*ID_FIELDS))
    encoded_df = entries_df.agg(encode_list(ranked).alias("list"))
    assert collect_sorted_rows(list_entries(encoded_df, "list")) == entries


def test_parses_only_supported_lap_time_formats(spark):
    cases = {
        "1:22.400": 82_400,
        "01:22.4": 82_400,
        "1:22:40": 82_400,
        "99:59.999": 5_999_999,
    }
    cases |= dict.fromkeys(["DNF", "0.00095", "1:60.0", "1:22", "1:22.4\n", None])
    assert evaluate_expression(spark, cases, lap_time_ms("text")) == list(
        cases.values()
    )


def test_parse_timestamp_requires_utc_offset(spark):
    noon = datetime(2030, 3, 1, 12, tzinfo=UTC)
    cases = {
        "2030-03-01T12:00:00Z": noon,
        "2030-03-01T17:30:00.000+05:30": noon,
        "2030-03-01T10:00-0200": noon,
        "2030-03-01T13:00:00,25+01": noon.replace(microsecond=250_000),
    }
    cases |= dict.fromkeys(
        ["2030-03-01T12:00:00", "2030-03-01", "2030-02-30T12:00:00Z", "now"]
    )
    assert evaluate_expression(spark, cases, parse_timestamp("text")) == list(
        cases.values()
    )
