"""Tests for fuzzy joins, code suggestions and identity resolution, on synthetic names and typos."""

import random
import string
from itertools import combinations

import pytest

from lapledger.operators.spelling import fuzzy_join, fuzzy_self_join
from lapledger.plans.quality.queries import (
    resolve_driver_identities,
    suggest_name_codes,
)
from lapledger.plans.quality.sql import UNMAPPED_NAMES
from lapledger.plans.seasons.sql import NAME_CODES
from tests.compare import as_tuples, collect_sorted_rows, run_sql
from tests.plans import explain_plan
from tests.tables import write_tables


def bounded_edit_distance(left, right):
    """Return the Levenshtein distance if it is at most 2, otherwise None."""
    if abs(len(left) - len(right)) > 2:
        return None
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            substitution_cost = previous[column - 1] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column] + 1, current[-1] + 1)
            )
        previous = current
        if min(previous) > 2:
            return None
    return previous[-1] if previous[-1] <= 2 else None


def test_fuzzy_join_finds_all_matches_within_two_edits(spark):
    rng, alphabet = random.Random(5), "abé\U0001f3c1"

    def mutate(text):
        index = rng.randint(0, len(text))
        return (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )

    targets = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(26), 90, 300] * 4
    }
    probes = set()
    for text in sorted(targets):
        for _ in range(3):
            probes |= {mutate(text), mutate(mutate(text)), mutate(mutate(mutate(text)))}

    def to_df(texts):
        return spark.createDataFrame([(text,) for text in texts], "text string")

    assert collect_sorted_rows(fuzzy_join(to_df(probes), to_df(targets), [])) == sorted(
        (probe, text, distance)
        for probe in probes
        for text in targets
        if (distance := bounded_edit_distance(probe, text)) is not None
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_suggests_code_of_closest_mapped_name(spark, data_root, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else f"{data_root}/sf0.01"
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def normalize(name):
        return name.strip(" ").translate(lowercase_map)

    mapped_names = as_tuples(
        run_sql(data_dir, f"FROM ({NAME_CODES}) WHERE code <> '' AND name NOTNULL")
    )
    expected = []
    for kind, name, *_ in sorted(as_tuples(run_sql(data_dir, UNMAPPED_NAMES))):
        matches = [
            (distance, candidate, code)
            for candidate_kind, candidate, code, *_ in mapped_names
            if candidate_kind == kind
            if (
                distance := bounded_edit_distance(normalize(name), normalize(candidate))
            )
            is not None
        ]
        distance, candidate, code = min(matches, default=(None, None, None))
        expected.append((kind, name, candidate, code, distance))
    assert collect_sorted_rows(suggest_name_codes(spark, data_dir)) == expected


def test_identity_resolution_merges_misspellings_and_separates_same_name_drivers(
    spark, tmp_path
):
    race_entries = [
        *[(20, "7", "Ada Lövgren")] * 6,
        (20, "7", "Ada Lovgern"),
        (20, "17", "ADA  LÖVGREN "),
        (20, "7", "Ivo Standin"),
        (21, "44", "Ada Lovgrenn"),
        (21, "5", "Ida Lövgren"),
        *[(20, "3", "Bo Marsh")] * 5,
        *[(20, "30", "Cy Twin"), (21, "31", "Cy Twin")] * 5,
        (20, "9", None),
    ]
    data_dir = write_tables(
        tmp_path,
        qualifying_lines=[],
        race_lines=[
            (line, season, "Formula1_2022.csv", "Alpha", "1", number, name)
            for line, (season, number, name) in enumerate(race_entries)
        ],
        code_lines=[
            (1, "driver", "AL", "Ada Lövgren"),
            (2, "driver", "AL", "Ada Lovgrenn"),
        ],
        feed_drivers=[(1, 30, 8, "Ada Lo\N{COMBINING DIAERESIS}vgren", "Red", "SWE")],
        archive_drivers=[
            (10, 7, "Ada Lövgren", "Red", "SWE"),
            (10, 3, "Bo Marsh", "Red", "AUS"),
            (11, 4, "Bo Marsh", "Blue", "CAN"),
        ],
    )
    cars_by_person = {}
    for row in resolve_driver_identities(spark, data_dir).collect():
        cars_by_person.setdefault((row.person_name, row.person_id), set()).add(
            (row.season_id, row.car_no)
        )
    assert sorted(
        (name, sorted(cars)) for (name, _), cars in cars_by_person.items()
    ) == [
        ("Ada Lövgren", [(10, 7), (20, 7), (20, 17), (21, 44), (30, 8)]),
        ("Bo Marsh", [(10, 3), (20, 3)]),
        ("Bo Marsh", [(11, 4)]),
        ("Cy Twin", [(20, 30)]),
        ("Cy Twin", [(21, 31)]),
        ("Ida Lövgren", [(21, 5)]),
        ("Ivo Standin", [(20, 7)]),
    ]


def test_identity_is_stable_across_car_number_and_country_changes(spark, tmp_path):
    def make_season_rows(season_id, year, name, number, team, tracks):
        return [
            (season_id, f"Formula1_{year}", track, "1", number, name, team)
            for track in tracks
        ]

    race_entries = [
        *make_season_rows(1, 2022, "Nia Mover", "7", "Red", "ABCD"),
        *make_season_rows(1, 2022, "Nia Mover", "8", "Red", "EFGH"),
        *make_season_rows(2, 2023, "Nia Mover", "9", "Red", "ABCD"),
        *make_season_rows(1, 2022, "Cy Twin", "30", "Red", "ABCD"),
        *make_season_rows(1, 2022, "Cy Twin", "31", "Blue", "ABCD"),
        *make_season_rows(2, 2023, "Cy Twin", "40", "Blue", "ABCD"),
        *make_season_rows(3, 2024, "Cy Twin", "41", "Red", "ABCD"),
    ]
    data_dir = write_tables(
        tmp_path,
        qualifying_lines=[],
        race_lines=[(line, *cells) for line, cells in enumerate(race_entries)],
        code_lines=[(1, "driver", "NM", "Nia Mover"), (2, "driver", "CT", "Cy Twin")],
        feed_drivers=[(1, 3, 5, "Gus Isles", "Red", "GB")],
        archive_drivers=[(9, 5, "Gus Isles", "Blue", "GBR")],
    )
    cars_by_person = {}
    for row in resolve_driver_identities(spark, data_dir).collect():
        cars_by_person.setdefault(row.person_id, []).append(row.car_no)
    assert sorted(map(sorted, cars_by_person.values())) == [
        [5, 5],
        [7, 8, 9],
        [30, 41],
        [31, 40],
    ]


def test_signature_shuffles_exclude_text_columns(spark):
    texts_df = spark.createDataFrame([("Ada Quick",), ("Ada Quack",)], "text string")
    plan_nodes = explain_plan(fuzzy_join(texts_df, texts_df, []), "formatted").split(
        "\n\n"
    )
    shuffles = [node for node in plan_nodes if "hashpartitioning(signature" in node]
    assert shuffles and not any(
        "text#" in node or "match#" in node for node in shuffles
    )


def test_fuzzy_self_join_finds_all_matching_pairs(spark):
    texts = {"", "a", "ab", "ba"}
    for base in ("abcde", "abcdefghi", "abcdefghijklmnopqrs"):
        deletions = [base[:i] + base[i + 1 :] for i in range(len(base))]
        for text in (base, *deletions):
            texts |= {text, *[f"{text[:i]}é{text[i:]}" for i in range(len(text) + 1)]}
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert collect_sorted_rows(fuzzy_self_join(texts_df)) == [
        pair for pair in combinations(sorted(texts), 2) if bounded_edit_distance(*pair)
    ]
