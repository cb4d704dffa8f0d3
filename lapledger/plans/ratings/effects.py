"""Ridge regression to separate driver and constructor effects on race results.

There is one coefficient per driver and per team, too many to hold in a single process. The normal
equations are instead solved on DataFrames using the conjugate gradient variant of Chronopoulos and
Gear (1989), which needs one join and one global reduction per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from lapledger.operators.joins import Joiner, resident
from lapledger.operators.keyed import union_by_name
from lapledger.plans.archive import Archive
from lapledger.runtime import IterationScope, run_with_metrics, stage

L2_PENALTY = 20.0
TOLERANCE = 0.002
MAX_ITERATIONS = 1_000

_EFFECT_KEY = ["kind", "name"]


def fit_effects(
    archive: Archive, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate the `expected_position` of each driver in an average car, and vice versa.

    The penalty makes the system diagonally dominant, so each effect's error is bounded by the
    largest residual divided by `penalty`. Iteration stops once that bound is within `tolerance`
    relative to every expected position.
    """
    season_totals = (
        archive.race_entries()
        .groupBy("season_id", "driver_id", "constructor_id")
        .agg(count("*").alias("entries"), F.sum("position").alias("total"))
    )
    agg_exprs = F.sum("entries").alias("entries"), F.sum("total").alias("total")
    pair_totals, metrics = run_with_metrics(
        stage,
        archive.with_names(season_totals)
        .groupBy("driver_name", "constructor_name")
        .agg(*agg_exprs),
        mean=try_divide(F.sum("total"), F.sum("entries")),
    )
    global_mean = metrics["mean"] or 0.0
    edges = pair_totals.selectExpr(
        "stack(2, 'driver', driver_name, 'constructor', constructor_name,"
        " 'constructor', constructor_name, 'driver', driver_name)"
        " AS (kind, name, partner_kind, partner_name)",
        "entries",
        "total",
    )
    initial_state = edges.groupBy(*_EFFECT_KEY).agg(
        F.sum("entries").alias("entries"),
        (F.sum("total") - global_mean * F.sum("entries")).alias("residual"),
        lit(global_mean).alias("estimate"),
        lit(0.0).alias("direction"),
        lit(0.0).alias("response"),
    )
    with resident(edges, *_EFFECT_KEY) as join_edges:
        solution = _solve(initial_state, join_edges, penalty, tolerance)
    return solution.select(
        *_EFFECT_KEY, "entries", col("estimate").alias("expected_position")
    )


def _solve(
    state: DataFrame, join_edges: Joiner, penalty: float, tolerance: float
) -> DataFrame:
    residual = col("residual")
    preconditioned = residual / (col("entries") + penalty)
    # System matrix times the preconditioned residual; the diagonal term reduces to the residual.
    matvec = residual + col("from_partners")
    prev_gamma = step_size = None
    loop = IterationScope(state.sparkSession)
    for _ in range(MAX_ITERATIONS):
        with loop.step():
            state, metrics = run_with_metrics(
                stage,
                _with_neighbour_sums(
                    state.withColumn("nudge", preconditioned), join_edges
                ),
                fit=F.sum(residual * preconditioned),
                curvature=F.sum(matvec * preconditioned),
                error=F.max(F.abs(residual)) / penalty,
                smallest=F.min(F.abs("estimate")),
            )
        if not metrics["error"] or metrics["error"] <= max(
            tolerance * metrics["smallest"], 1e-9
        ):
            return state
        beta = metrics["fit"] / prev_gamma if prev_gamma else 0.0
        correction = beta * metrics["fit"] / step_size if step_size else 0.0
        prev_gamma = metrics["fit"]
        step_size = metrics["fit"] / (metrics["curvature"] - correction)
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("response")
        state = state.select(
            *_EFFECT_KEY,
            "entries",
            (residual - step_size * direction_matvec).alias("residual"),
            (col("estimate") + step_size * direction).alias("estimate"),
            direction.alias("direction"),
            direction_matvec.alias("response"),
        )
    raise RuntimeError(f"the effects did not converge in {MAX_ITERATIONS} steps")


def _with_neighbour_sums(state: DataFrame, join_edges: Joiner) -> DataFrame:
    """Add `from_partners`, the sum of neighbours' `nudge` values weighted by shared entries."""
    messages = join_edges(state.select(*_EFFECT_KEY, "nudge")).selectExpr(
        "partner_kind AS kind",
        "partner_name AS name",
        "entries * nudge AS from_partners",
    )
    combined = union_by_name([state.drop("nudge"), messages])
    value_cols = [column for column in combined.columns if column not in _EFFECT_KEY]
    return combined.groupBy(*_EFFECT_KEY).agg(
        *[F.sum(column).alias(column) for column in value_cols]
    )
