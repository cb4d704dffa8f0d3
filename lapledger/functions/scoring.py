"""Column expressions for championship points and places gained."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit

# Championship points for first to tenth place, and the number of places on the podium.
POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
PODIUM_PLACES = 3


def points(position: str | Column, scale: Sequence[int] = POINTS_SCALE) -> Column:
    """Return a position's points, or 0 outside `scale`. Uses an array lookup to avoid a join."""
    position_column = col(position) if isinstance(position, str) else position
    points_lookup = lit(list(scale)).cast("array<bigint>")
    return coalesce(get(points_lookup, (position_column - 1).try_cast("int")), lit(0))


def places_gained(
    start: str = "quali_position", finish: str = "race_position"
) -> Column:
    """Return the places gained from `start` to `finish`; negative when places were lost."""
    return col(start).cast("long") - col(finish)
