"""Rule-based quality filtering: a table of thresholds compiled into one column expression.

Counts and rule checks use only built-in functions on the text, so the filter runs in a single pass
with no shuffle or UDF. The rule types follow Rae et al., "Scaling language
models: methods, analysis and insights from training Gopher" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from lapledger.llm.text import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    let,
    split_lines,
    occurrences,
    null_to_empty,
    phrase,
    places,
    extract_words,
)

WINDOW_WORDS = 3

# Common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los las se del por con no una su para es al lo
    """.split())


class QualityRule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by `per`."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = inf

    def is_broken(self, counts: Column) -> Column:
        """Check whether the rule is violated. A ratio with a zero denominator always passes."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return value.between(self.at_least, self.at_most).eqNullSafe(False)


BASE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    QualityRule("line_length", "n_words", per="n_lines", at_least=3),
)


def assess(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of text counts, `broken_rules` names, and `kept` (true if all rules pass).

    | n_words        | words, delimited by ASCII whitespace                               |
    | word_chars     | code points in those words                                         |
    | n_symbols      | characters typical of markup and spam                              |
    | n_stop_words   | words whose lowercase form is in `stop_words`                      |
    | n_lines        | lines containing at least one word                                 |
    | n_dup_lines    | non-blank lines that duplicate an earlier line                     |
    | n_repeat_words | words in any three-word window that occurs more than once          |

    All counts are zero for null or empty text. Other languages need their own `stop_words`.
    """
    text = null_to_empty(text)

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": occurrences(text, SYMBOL_PATTERN),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def apply_rules(counts: Column) -> Column:
        results = array(*[when(rule.is_broken(counts), rule.name) for rule in rules])
        violations = F.filter(
            results.cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    parsed = struct(extract_words(text).alias("words"), non_blank_lines.alias("lines"))
    return let(let(parsed, compute_counts), apply_rules)


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows whose `text` passes every rule, with all columns unchanged.

    Each row, including duplicates, is evaluated independently on its full text. Nulls in other
    columns have no effect. Null or empty text fails the length rule, and empty input gives empty
    output.
    """
    return docs.filter(assess(col("text"), rules, stop_words)["kept"])


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, sorting to find duplicates in O(n log n) instead of O(n^2).

    Windows are first sorted as 64-bit keys, with a hash in the high half and the start index in the
    low half. Only windows that share a hash are then materialized as text and compared exactly.
    """

    def encode_window(start: Column) -> Column:
        window_hash = F.hash(*[words[start + offset] for offset in range(WINDOW_WORDS)])
        return shiftleft(window_hash.cast("long"), 32) + start

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            phrase(words, start, WINDOW_WORDS).alias("text"), start.alias("start")
        )

    def get_word_positions(window: Column) -> Column:
        return array(*[window["start"] + offset for offset in range(WINDOW_WORDS)])

    keys = transform(places(size(words) - WINDOW_WORDS + 1), encode_window)
    candidates = _filter_shared_prefix(keys, lambda key: shiftright(key, 32))
    repeated = _filter_shared_prefix(
        transform(candidates, decode_window), lambda window: window["text"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_shared_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return items that share a prefix with another. The prefix must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            before, after = (
                get_prefix(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(item) == before) | (get_prefix(item) == after)

        return F.filter(sorted_items, matches_adjacent)

    return let(sort_array(items), keep_duplicates)
