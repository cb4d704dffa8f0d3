"""Tests for chat formatting. All turns and templates are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lapledger.llm import chat, queries, sql
from lapledger.llm.chat import Turn
from tests.compare import as_tuples, assert_same_table, collect_sorted_rows
from tests.llm import samples

CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURNS = [Turn("user", "Hi"), Turn("assistant", "(hmm) Hello"), Turn("user", "Bye")]

FRAGMENTS = [
    "#",
    "### ",
    "\\",
    "</turn>",
    "</turn",
    ":",
    " ",
    "\n",
    "7304918265",
    "😀",
    "a",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def digest(text):
    return sha256(text.encode()).hexdigest()


def extract_turn_texts(rendering):
    return [rendering.text[span.text_start : span.text_end] for span in rendering.turns]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=4))
def test_render_escapes_delimiters_and_round_trips(turns):
    rendering = chat.render(chat.marked_turns, turns)
    assert rendering.text.count("###") == rendering.text.count("</turn>") == len(turns)
    assert chat.parse_turns(rendering.text) == turns
    assert [chat.unescape(text) for text in extract_turn_texts(rendering)] == [
        turn.text for turn in turns
    ]


def test_finds_spans_in_custom_template():
    def uppercase_template(turns):
        return "<s>" + "".join(
            f"[{i} {role}]{text.upper()}[/]" for i, (role, text) in enumerate(turns)
        )

    rendering = chat.render(uppercase_template, [*TURNS, Turn("assistant", "[/]")])
    assert extract_turn_texts(rendering) == ["HI", "(HMM) HELLO", "BYE", "[/]"]
    assert rendering.turns[0] == ("user", 3, 16, 11, 13)
    assert rendering.rewritten_at is None and rendering.turns[-1].end == len(
        rendering.text
    )


def test_rewritten_history_is_flagged_and_has_no_loss_spans(spark):
    def rewriting_template(turns):
        history = "".join(turn.text for turn in turns[:-1]).replace("(hmm) ", "")
        return history + "".join(turn.text for turn in turns[-1:])

    rows = [
        (count, i, *turn) for count in (2, 3) for i, turn in enumerate(TURNS[:count])
    ]
    formatted_df = chat.format_chats(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA), rewriting_template
    )
    assert sorted(
        formatted_df.select("conv_id", "text", "rewritten_at", "loss_spans").collect()
    ) == [
        (2, "Hi(hmm) Hello", None, [(2, 13)]),
        (3, "HiHelloBye", 2, []),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\\## 😀" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie b"),
        (1, 5, "user", "tie a"),
        (1, -2, None, None),
        *[(1, 70, "assistant", "twice")] * 2,
        (None, 0, "assistant", long_text),
    ]
    df = samples.with_clashing_columns(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    )
    transcript = (
        "\n\nuser\ntie a\nuser\ntie b\n" + "assistant\ntwice\n" * 2 + "user\nlast\n"
    )
    assert [
        row[:5]
        for row in collect_sorted_rows(chat.compute_chat_digests(chat.format_chats(df)))
    ] == [
        (
            None,
            1,
            digest(f"assistant\n{long_text}\n"),
            len(long_text),
            digest(long_text),
        ),
        (1, 6, digest(transcript), 10, digest("twicetwice")),
    ]


def test_splits_long_conversation_without_data_loss(spark, as_if_huge):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(1_000)]
    rows = [(1, i**2, *turn) for i, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    with as_if_huge():
        formatted_df = chat.format_chats(df, part_turns=64)
        parts = sorted(formatted_df.select("part", "text").collect())
        (digest_row,) = chat.compute_chat_digests(formatted_df).collect()
    assert [part for part, _ in parts] == list(range(16))
    assert "".join(text for _, text in parts) == chat.marked_turns(turns)
    assert digest_row.loss_sha256 == digest("".join(turn.text for turn in turns[1::2]))


def numbering(turns):
    return "<s>" + "".join(
        f"[{i} {role}]{text}" for i, (role, text) in enumerate(turns)
    )


def last_280(turns):
    return "".join(f"{role}: {text}\n" for role, text in turns[-280:])


@pytest.mark.parametrize("template, rewritten_at", [(numbering, None), (last_280, 280)])
def test_custom_template_receives_every_full_prefix(spark, template, rewritten_at):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(300)]
    df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], CONVERSATIONS_SCHEMA
    )
    (row,) = chat.format_chats(df, template).collect()
    assert (row.text, row.rewritten_at, row.turns) == chat.render(template, turns)
    assert (row.text, row.rewritten_at, row.is_whole) == (
        template(turns),
        rewritten_at,
        True,
    )


def test_template_incorrectly_declared_independent_raises(spark):
    df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(TURNS)], CONVERSATIONS_SCHEMA
    )
    with pytest.raises(PythonException, match="declared independent"):
        chat.format_chats(df, chat.IndependentTurns(numbering)).collect()


def test_chat_digests_match_brute_force_and_sql(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    rows = sorted(
        samples.read_rows(data_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        turns = [(row["role"], row["text"] or "") for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    result = queries.chat_digests(spark, data_dir).toArrow()
    assert sorted(row[:5] for row in as_tuples(result)) == expected
    assert_same_table(result, samples.run_sql(data_dir, sql.CHAT_DIGESTS))


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.compute_chat_digests(
            chat.format_chats(spark.createDataFrame([], CONVERSATIONS_SCHEMA))
        ).count()
        == 0
    )
