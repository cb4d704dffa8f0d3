"""Backfill UNKNOWN codes in stored facts from newly accepted aliases, without a reload."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from lapledger.functions.cells import UNKNOWN, has_text
from lapledger.operators.keyed import join_null_safe, union_with_label
from lapledger.plans.seasons.codes import join_by_kind
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import run_with_metrics, run_concurrently, stage
from lapledger.schemas import FACT_TABLES, NAME_COLUMNS, TableSpec

logger = logging.getLogger(__name__)

ALIASES = TableSpec(
    "accepted_aliases", "kind string, name string, code string", ("kind", "name")
)
BACKFILLED_CODES = TableSpec(
    "mended_codes",
    "fact_table string, id bigint, kind string, code string",
    key=("fact_table", "id", "kind"),
)


def backfill(store: SeasonStore, files: SeasonFiles, aliases: DataFrame) -> DataFrame:
    """Store `aliases` (`kind`, `name`, `code`) and backfill the facts loaded from `files`.

    Only UNKNOWN codes are updated and only affected year partitions are rewritten; dimensions are
    unchanged. A previously accepted alias keeps its code. If a name has several new codes, the
    lowest is used. Each update is recorded in `mended_codes` before it is applied, so an
    interrupted run is safe to retry. Returns counts of backfilled (`mended`) and remaining
    `unknown` codes per fact table and kind.
    """
    valid_aliases = aliases.filter(
        isnotnull("name") & has_text("code") & (col("code") != UNKNOWN)
    )
    store.table(ALIASES).insert_new(
        valid_aliases.groupBy("kind", "name").agg(F.min("code").alias("code"))
    )

    updates, metrics = run_with_metrics(
        stage, _find_code_updates(store, files), years=collect_set(_partition())
    )
    audit_rows = updates.unpivot(
        ["fact_table", "id"], list(NAME_COLUMNS), "kind", "code"
    )
    store.table(BACKFILLED_CODES).insert_new(audit_rows.dropna(subset="code"))

    def rewrite_partitions(spec: TableSpec) -> None:
        table_updates = updates.filter(col("fact_table") == spec.name)
        code_columns = {
            f"{kind}_code": coalesce(kind, f"{kind}_code") for kind in NAME_COLUMNS
        }
        for year in [
            partition.year
            for partition in metrics["years"]
            if partition.fact_table == spec.name
        ]:
            facts = store.table(spec).read()
            backfilled = join_null_safe(
                facts, table_updates, ["year", "id"], "left"
            ).withColumns(code_columns)
            store.table(spec).replace_partition(year, backfilled)

    run_concurrently(
        store.spark, *[partial(rewrite_partitions, spec) for spec in FACT_TABLES]
    )
    report = stage(_build_backfill_report(store))
    for row in report.collect():
        logger.info("%s, %s codes: %d mended, %d still unknown", *row)
    return report


def with_backfilled_count(store: SeasonStore, facts: DataFrame) -> DataFrame:
    """Add `mended`, the number of each fact's codes that were backfilled since it was loaded."""
    fact_key = ["fact_table", "id"]
    counts = store.table(BACKFILLED_CODES).read().groupBy(fact_key).count()
    backfilled_count = zeroifnull("count").cast("int").alias("mended")
    return facts.join(counts, fact_key, "left").select(*facts.columns, backfilled_count)


def _partition() -> Column:
    return struct("fact_table", "year")


def _is_unknown(kind: str) -> Column:
    return col(f"{kind}_code") == UNKNOWN


def _find_code_updates(store: SeasonStore, files: SeasonFiles) -> DataFrame:
    """Return the facts to backfill, with one new-code column per kind; null means no change."""
    tables = {spec.name: files.lines(spec).accepted for spec in FACT_TABLES}
    lines = union_with_label("fact_table", tables)
    resolved = lines
    aliases = store.table(ALIASES).read()
    for kind, name_column in NAME_COLUMNS.items():
        resolved = join_by_kind(
            resolved, aliases, kind, {name_column: "name"}, "code", asked=lines
        )
        resolved = resolved.withColumnRenamed("code", f"new_{kind}")

    # IDs can overlap between loads in the same store, so the join key includes the source file.
    join_keys = ["fact_table", "season_id", "file_name", "file_id", "line_id"]
    new_code_columns = [f"new_{kind}" for kind in NAME_COLUMNS]
    resolved = resolved.select(*join_keys, *new_code_columns).dropna(
        "all", subset=new_code_columns
    )
    incomplete_facts = store.facts().filter(greatest(*map(_is_unknown, NAME_COLUMNS)))
    code_updates = [
        when(_is_unknown(kind), col(f"new_{kind}")).alias(kind) for kind in NAME_COLUMNS
    ]
    matched = join_null_safe(incomplete_facts, resolved, join_keys, "inner")
    return matched.select("fact_table", "year", "id", *code_updates).dropna(
        "all", subset=list(NAME_COLUMNS)
    )


def _build_backfill_report(store: SeasonStore) -> DataFrame:
    aggregations = [count_if(_is_unknown(kind)).alias(kind) for kind in NAME_COLUMNS]
    unknown_counts = store.facts().groupBy("fact_table").agg(*aggregations)
    backfilled_counts = (
        store.table(BACKFILLED_CODES).read().groupBy("fact_table", "kind").count()
    )
    return (
        unknown_counts.unpivot("fact_table", list(NAME_COLUMNS), "kind", "unknown")
        .join(backfilled_counts, ["fact_table", "kind"], "left")
        .select("fact_table", "kind", zeroifnull("count").alias("mended"), "unknown")
    )
