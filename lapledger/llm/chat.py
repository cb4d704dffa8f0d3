"""Format conversations for training, treating the chat template as a black box.

A template is any function from a list of turns to a string. It is rendered incrementally, one turn
at a time, and the text appended at each step is that turn's span. If an output does not start with
the previous output, the template rewrites history and no span is valid.

A turn's rendering may depend on any earlier turn, so each conversation is rendered in full. Long
conversations are split across tasks only if the template is declared `IndependentTurns`.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    lit,
    md5,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.llm.text import null_to_empty
from lapledger.operators.keyed import union_by_name
from lapledger.operators.ordered import row_number, ordered_scan_parts

PART_TURNS = 256
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Digits are unaffected by templates that trim, quote or change the case of the text.
_PROBE_TEXT = "7304918265"
_TIE_BREAK_CHARS = 64
_BATCH_ROWS = 256
_FORMATTED_SCHEMA = (
    "part bigint, is_whole boolean, text string, rewritten_at int, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)
_DIGEST_INPUT_SCHEMA = "part bigint, text string, rewritten_at int, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and of its text in the output, in code points with exclusive ends."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderResult(NamedTuple):
    """A template's output and the zero-based index of the first turn that rewrote history."""

    text: str
    rewritten_at: int | None
    turns: list[Span]


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class IndependentTurns:
    """Declares that a template's output is the concatenation of its turns rendered separately."""

    template: Template

    def __call__(self, turns: Sequence[Turn]) -> str:
        return self.template(turns)


@IndependentTurns
def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template. Escapes delimiters in roles and texts; `parse_turns` is its inverse."""
    return "".join(
        TURN_START
        + escape(role).replace(ROLE_END, ":\\ ")
        + ROLE_END
        + escape(text)
        + TURN_END
        for role, text in turns
    )


def parse_turns(text: str) -> list[Turn]:
    raw_turns = [turn.removeprefix(TURN_START) for turn in text.split(TURN_END)[:-1]]
    return [Turn(*map(unescape, turn.split(ROLE_END, 1))) for turn in raw_turns]


def escape(text: str) -> str:
    """Insert backslashes into turn delimiters so they cannot appear even as substrings."""
    return (
        text.replace("\\", "\\\\")
        .replace("##", "\\#\\#")
        .replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render(template: Template, turns: Sequence[Turn]) -> RenderResult:
    """Render every prefix of `turns` and derive spans by comparing consecutive outputs."""
    previous, spans = template([]), []
    for index, turn in enumerate(turns):
        current = template(turns[: index + 1])
        if not current.startswith(previous):
            return RenderResult(template(turns), index, [])

        # Render the turn with a known text to find the header and footer that the template adds.
        probed = template([*turns[:index], Turn(turn.role, _PROBE_TEXT)])
        header, _, footer = probed[len(previous) :].rpartition(_PROBE_TEXT)
        start = len(previous) + len(commonprefix([header, current[len(previous) :]]))
        end = len(current) - len(commonprefix([footer[::-1], current[start:][::-1]]))
        spans.append(Span(turn.role, len(previous), len(current), start, end))
        previous = current
    return RenderResult(previous, None, spans)


def format_chats(
    conversations: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Return each conversation's `text`, the spans of its `turns` and its training `loss_spans`.

    Loss spans cover the texts of `loss_roles`, excluding delimiters. If the template rewrites
    history, `rewritten_at` is the turn where this was detected and both span arrays are empty.

    By default, every prefix is rendered from the start and each conversation yields one row. With
    an `IndependentTurns` template, a conversation longer than `part_turns` is split into rows
    numbered by `part` from 0, whose texts concatenate to the full text. Rendering fails if it finds
    that the turns are not independent. `is_whole` guarantees a row is its conversation's only one.

    Rows are sorted by `turn`, nulls last, with ties broken by role and text. Duplicate rows become
    duplicate turns. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Texts are never truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    # Range boundaries store the sort key, so represent a long text by its prefix and hash.
    text_prefix = substring(text, 1, _TIE_BREAK_CHARS)
    sort_key = struct(isnull("turn"), "turn", role, text_prefix, md5(text))
    rows = conversations.select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )
    is_splittable = isinstance(template, IndependentTurns)
    if is_splittable:
        numbered = ordered_scan_parts(rows, ["conv_id"], ["place"], number=row_number())
        part = floor((col("number") - 1) / part_turns)
    else:
        numbered, part = [rows.withColumnRenamed("place", "number")], lit(0).cast(
            "long"
        )
    sorted_turns = sort_array(collect_list(struct("number", "role", "text"))).alias(
        "turns"
    )
    parts = union_by_name(
        df.groupBy("conv_id", part.alias("part")).agg(sorted_turns) for df in numbered
    )

    def render_records(records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            turns = [Turn(turn["role"], turn["text"]) for turn in record["turns"]]
            result = render(template, turns)
            if is_splittable and result.text != "".join(
                template([turn]) for turn in turns
            ):
                raise ValueError(
                    "the template is declared independent, but its turns are not"
                )
            is_whole = not is_splittable or (
                record["part"] == 0 and len(turns) < part_turns
            )
            yield record | result._asdict() | {"is_whole": is_whole}

    loss_spans = F.transform(
        F.filter("turns", lambda turn: turn["role"].isin(*loss_roles)),
        lambda turn: struct(
            turn["text_start"].alias("start"), turn["text_end"].alias("end")
        ),
    )
    return _map_records(parts, render_records, _FORMATTED_SCHEMA).withColumn(
        "loss_spans", loss_spans
    )


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests of the default template's output, for auditing against the source data.

    `turns_sha256` covers each parsed role and text, each followed by a line feed. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Rows marked `is_whole` are hashed before
    the shuffle. SHA-256 is sequential, so a longer conversation's parts stream through one task.

    Rows with a null `conv_id` form one conversation. Empty, very long and duplicate turns are all
    included as is. Other columns are ignored, and empty input gives empty output.
    """

    def digest_unsplit(records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            if record["is_whole"]:
                record = {"conv_id": record["conv_id"], **_digest_parts([record])}
            yield record

    def digest_remaining(records: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, n_turns), parts in groupby(
            records, itemgetter("conv_id", "n_turns")
        ):
            yield from (
                [{"conv_id": conv_id, **_digest_parts(parts)}]
                if n_turns is None
                else parts
            )

    input_columns = [
        "conv_id",
        "part",
        "is_whole",
        "text",
        "rewritten_at",
        "loss_spans",
    ]
    first_pass = _map_records(
        formatted.select(input_columns),
        digest_unsplit,
        f"{_DIGEST_INPUT_SCHEMA}, {_DIGESTS_SCHEMA}",
    )
    sorted_parts = first_pass.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_records(sorted_parts, digest_remaining, _DIGESTS_SCHEMA)


def _digest_parts(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for turn in parse_turns(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            stats["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            stats["loss_chars"] += len(loss_text)
        stats["formatted_chars"] += len(part["text"])
        stats["rewrites_history"] |= part["rewritten_at"] is not None
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_records(
    rows: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition through `transform`, which yields `conv_id` and `output_ddl` fields."""
    schema = StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            record
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for record in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(transform_batches, schema)
