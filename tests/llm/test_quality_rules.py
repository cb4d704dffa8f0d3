import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lapledger.llm import queries, sql
from lapledger.llm.quality_rules import QualityRule, assess, filter_by_quality_rules
from tests.compare import assert_same_table
from tests.llm import samples


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


def verdicts(spark, texts, **options):
    docs = samples.documents(spark, enumerate(texts))
    return [row[0] for row in docs.select(assess(col("text"), **options)).collect()]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab  \n#é", k=rng.randrange(200))) for _ in range(200)
    ]
    # Use enough distinct trigrams to trigger collisions in a 32-bit hash.
    long_text = " ".join(f"w{number}" for number in range(400_000))
    texts = [*samples.EDGE_CASE_TEXTS, *random_texts, long_text, "x y\n" * 100_000]
    for text, verdict in zip(texts, verdicts(spark, texts), strict=True):
        assert compute_expected_counts(text).items() <= verdict.asDict().items()


@pytest.mark.parametrize(
    "text, broken",
    [
        (samples.generate_prose(1, words=50), []),
        (samples.generate_prose(1, words=49), ["length"]),
        (None, ["length"]),
        (" ".join([samples.generate_prose(1, 30, 30)] * 2), ["repeated_phrases"]),
        (samples.generate_prose(1) + " " + "x" * 900, ["word_length"]),
        (samples.generate_prose(1) + "#" * 8, []),
        (samples.generate_prose(1) + "#" * 9, ["symbols"]),
        (" ".join(f"item{number}" for number in range(80)), ["stop_words"]),
        (
            "\n".join(
                f"{samples.generate_prose(seed, 12)}\nagain" for seed in range(9)
            ),
            ["repeated_lines"],
        ),
        (samples.generate_prose(1, line_words=2), ["line_length"]),
    ],
    ids=lambda value: "+".join(value) if isinstance(value, list) else "text",
)
def test_each_rule_detects_its_violation(spark, text, broken):
    (verdict,) = verdicts(spark, [text])
    assert (verdict.broken_rules, verdict.kept) == (broken, not broken)


def test_custom_rules_override_defaults(spark):
    rules = [QualityRule("short", "n_words", at_most=1)]
    assert [
        verdict.kept for verdict in verdicts(spark, ["", "a", "a b"], rules=rules)
    ] == [1, 1, 0]


def test_filter_preserves_valid_rows_without_shuffle_or_udf(spark):
    valid_text = samples.generate_prose(1)
    rows = [(1, valid_text), (1, valid_text), (None, valid_text, None), (2, None)]
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.collect() == docs.collect()[:3]
    assert not re.search(
        "Exchange|Python|Arrow", samples.get_executed_plan(filtered_df)
    )
    assert filter_by_quality_rules(docs.limit(0)).collect() == []


def test_query_matches_reference_sql_and_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.rule_verdicts(spark, data_dir).toArrow()
    assert_same_table(result, samples.run_sql(data_dir, sql.RULE_VERDICTS))
    kept_by_id = {
        row["doc_id"]: row["kept"] for row in result.to_pylist() if row["n_words"] >= 50
    }
    labels = [
        row
        for row in samples.read_rows(data_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.97 * len(labels)
