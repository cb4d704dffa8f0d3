from contextlib import nullcontext
from operator import itemgetter

import pytest

from lapledger.llm import queries, sql
from lapledger.llm.line_dedup import drop_duplicate_lines
from tests.compare import as_tuples, assert_same_table, collect_sorted_rows
from tests.llm import samples
from tests.llm.brute_force import sha256_hex


def run_line_dedup(spark, rows, **options):
    result = drop_duplicate_lines(samples.documents(spark, rows), **options)
    return collect_sorted_rows(result.select("doc_id", "text", "n_lines", "n_dropped"))


@pytest.mark.parametrize("huge", [False, True])
def test_line_dedup_matches_hand_computed_example(spark, as_if_huge, huge):
    rows = [
        (None, "shared footer\nonly without an id"),
        (None, "only without an id"),
        (1, "Shared Footer\nnine char\nShared Footer\nÉCOLE NORMALE"),
        (2, "first\n \tSHARED footer\r\nnine char\n\nécole normale\nshared footer\n"),
        (3, "shared footer"),
        (3, "shared footer"),
        (3, "twice in one id\nshared footer\ntwice in one id"),
        (4, None),
        (5, ""),
    ]
    with as_if_huge() if huge else nullcontext():
        assert run_line_dedup(spark, rows) == [
            (None, "only without an id", 1, 0),
            (None, "only without an id", 2, 1),
            (1, rows[2][1], 4, 0),
            (2, "first\nnine char\n\nécole normale\n", 7, 2),
            (3, "", 1, 1),
            (3, "", 1, 1),
            (3, "twice in one id\ntwice in one id", 3, 1),
            (4, "", 1, 0),
            (5, "", 1, 0),
        ]


def test_threshold_uses_document_frequency(spark):
    rows = [(1, "in three\nin two\nin two"), (2, "in two\nin three"), (3, "in three")]
    result = run_line_dedup(spark, rows, min_documents=3, min_length=1)
    assert [row[1] for row in result] == [rows[0][1], "in two", ""]


def test_preserves_line_order_in_long_text(spark):
    lines = [f"line number {number}" for number in range(200_000)]
    result = run_line_dedup(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert result[1] == (2, "\n".join(lines[1::2]), 200_000, 100_000)


def test_extra_columns_pass_through_or_are_replaced(spark):
    rows = [(1, "shared footer"), (2, "own\nshared footer")]
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    row = drop_duplicate_lines(docs).filter("doc_id = 2").first()
    assert (row.text, row.n_lines, row.n_dropped, len(row)) == (
        "own",
        2,
        1,
        len(docs.columns),
    )
    assert row.line == row.lost == row["odd.name"] == "extra"


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_query_matches_brute_force_and_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    seen = set()
    expected = []
    for row in sorted(
        samples.read_rows(data_dir, "documents"), key=itemgetter("doc_id")
    ):
        lines = (row["text"] or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line for line, key in zip(lines, keys) if len(key) < 10 or key not in seen
        ]
        expected.append(
            (
                row["doc_id"],
                len(lines),
                len(lines) - len(retained_lines),
                sha256_hex("\n".join(retained_lines)),
            )
        )
        seen.update(keys)
    result = queries.line_duplicates(spark, data_dir).toArrow()
    assert sorted(as_tuples(result)) == expected
    assert_same_table(result, samples.run_sql(data_dir, sql.LINE_DUPLICATES))
