"""Diagnostics for fixing the code files: unmapped names, suggested matches and alias groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from lapledger.functions.cells import has_text
from lapledger.functions.names import normalize_ascii_case
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key, union_by_name
from lapledger.operators.spelling import fuzzy_join
from lapledger.plans.seasons.codes import get_latest_name_codes
from lapledger.runtime import stage
from lapledger.schemas import NAME_COLUMNS


def find_unmapped_names(
    qualifying_lines: DataFrame, race_lines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the names that load as UNKNOWN, with the reason and their line and season counts."""
    name_cols = [col(column).alias(kind) for kind, column in NAME_COLUMNS.items()]
    name_counts = (
        union_by_name([qualifying_lines, race_lines])
        .unpivot("season_id", name_cols, "kind", "name")
        .dropna(subset="name")
        .groupBy("kind", "name")
        .agg(
            count("*").alias("line_count"), count_distinct("season_id").alias("seasons")
        )
    )
    reason = when(col("line_id").isNull(), "not_listed").otherwise("blank_code")
    return (
        name_counts.join(get_latest_name_codes(codes), ["kind", "name"], "left")
        .filter(~has_text("code"))
        .select("kind", "name", reason.alias("reason"), "line_count", "seasons")
    )


def suggest_codes(unmapped: DataFrame, codes: DataFrame) -> DataFrame:
    """Suggest the closest mapped name of the same kind within an edit distance of two, if any."""
    names = stage(
        unmapped.select("kind", "name", normalize_ascii_case("name").alias("text"))
    )
    mapped = get_latest_name_codes(codes).filter(has_text("code")).dropna(subset="name")
    candidates = first_row_per_key(
        mapped.select(
            "kind", normalize_ascii_case("name").alias("text"), "name", "code"
        ),
        ["kind", "text"],
        "name",
    )
    matches = fuzzy_join(names, candidates, ["kind"]).join(
        candidates.toDF("kind", "match", "suggested_name", "suggested_code"),
        ["kind", "match"],
    )
    nearest = first_row_per_key(
        matches, ["kind", "text"], struct("distance", "suggested_name")
    )
    return names.join(nearest, ["kind", "text"], "left").select(
        "kind", "name", "suggested_name", "suggested_code", "distance"
    )


def build_alias_groups(codes: DataFrame) -> DataFrame:
    """Assign each name to its connected component of names and codes, including superseded lines.

    Only names with multiple codes connect codes, so the graph is limited to those few codes.
    """
    valid_codes = codes.filter(has_text("name") & has_text("code"))
    mappings = valid_codes.select(
        "kind", "name", struct("kind", "code").alias("node")
    ).distinct()
    first_codes = mappings.groupBy("kind", "name").agg(F.min("node").alias("first"))
    edges = join_lookup(mappings, first_codes, ["kind", "name"]).select("node", "first")
    labelled = mappings.join(connected_components(edges), "node", "left")
    grouped = stage(labelled.withColumn("component", coalesce("component", "node")))
    group_stats = grouped.groupBy("component").agg(
        F.min("node.code").alias("group_code"),
        count_distinct("name").alias("name_count"),
        count_distinct("node.code").alias("code_count"),
    )
    members = grouped.select("kind", "name", "component").distinct()
    return join_lookup(members, group_stats, ["component"]).drop("component")
