"""Schemas, keys and not-null constraints for the input tables and both output models.

The *flat* model is built from season files: fact tables that reference three dimensions by code.
The *nested* model is built from feeds: one record per meeting with two ranked lists, and dimensions
whose ids are unique only within a season.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `schema` is a flat DDL string; `required` columns must not be null."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


ARCHIVE_CONSTRUCTORS = TableSpec(
    "constructors",
    "season_id bigint, constructor_id bigint, constructor_name string",
    key=("season_id", "constructor_id"),
    required=("season_id", "constructor_id", "constructor_name"),
)
ARCHIVE_DRIVERS = TableSpec(
    "drivers",
    "season_id bigint, driver_id bigint, driver_name string, team_name string, "
    "country_code string",
    key=("season_id", "driver_id"),
    required=("season_id", "driver_id", "driver_name"),
)
ARCHIVE_TRACKS = TableSpec(
    "tracks",
    "season_id bigint, track_id bigint, track_name string, circuit_key string, "
    "country_name string, location string",
    key=("season_id", "track_id"),
    required=("season_id", "track_id", "track_name", "circuit_key"),
)
ARCHIVE_RESULTS = TableSpec(
    "race_results",
    "season_id bigint, race_id bigint, meeting_key string, circuit_key string, date string, "
    "year int, quali_positions string, race_positions string",
    key=("season_id", "race_id"),
    required=(
        "season_id",
        "race_id",
        "meeting_key",
        "circuit_key",
        "date",
        "year",
        "quali_positions",
        "race_positions",
    ),
)
ARCHIVE_TABLES = (
    ARCHIVE_CONSTRUCTORS,
    ARCHIVE_DRIVERS,
    ARCHIVE_TRACKS,
    ARCHIVE_RESULTS,
)
# The ranked lists exploded to one row per entry. `list_name` names the source column.
LIST_ENTRIES = TableSpec(
    "list_entries",
    "season_id bigint, race_id bigint, list_name string, position bigint, driver_id bigint, "
    "constructor_id bigint",
    key=("season_id", "race_id", "list_name", "position"),
)


def _build_fact_table_spec(name: str, extra_columns: str = "") -> TableSpec:
    return TableSpec(
        name,
        "id bigint, file_name string, file_id bigint, line_id bigint, season_id bigint, year int, "
        "track_code string, driver_code string, constructor_code string, position string"
        + extra_columns,
        key=("id",),
        required=("id", "track_code", "driver_code", "constructor_code"),
        partition_by=("year",),
    )


QUALIFYING_RESULTS = _build_fact_table_spec("qualifying_results")
RACE_RESULTS = _build_fact_table_spec("race_results", ", starting_grid int")
FACT_TABLES = (QUALIFYING_RESULTS, RACE_RESULTS)

# Maps each kind of code to the result column that holds the corresponding name.
NAME_COLUMNS = {"track": "track", "driver": "driver", "constructor": "team"}

DIMENSIONS = {
    kind: TableSpec(
        f"{kind}s",
        f"{kind}_id string, {kind}_name string, file_id bigint",
        key=(f"{kind}_id",),
        required=(f"{kind}_id", f"{kind}_name"),
    )
    for kind in NAME_COLUMNS
}

QUALIFYING_RAW_COLUMNS = (
    "track",
    "position",
    "car_no",
    "driver",
    "team",
    "q1",
    "q2",
    "q3",
    "laps",
)
RACE_RAW_COLUMNS = (
    "track",
    "position",
    "car_no",
    "driver",
    "team",
    "starting_grid",
    "laps",
    "time_retired",
    "points",
    "set_fastest_lap",
    "fastest_lap_time",
)


def _build_result_lines_schema(raw_columns: tuple[str, ...]) -> str:
    string_columns = ", ".join(f"{column} string" for column in raw_columns)
    return f"line_id bigint, season_id bigint, file_name string, {string_columns}"


INPUT_SCHEMAS = {
    "qualifying_lines": _build_result_lines_schema(QUALIFYING_RAW_COLUMNS),
    "race_lines": _build_result_lines_schema(RACE_RAW_COLUMNS),
    "code_lines": "line_id bigint, kind string, code string, name string",
    "feed_drivers": (
        "seq bigint, season_id bigint, driver_number bigint, full_name string, team_name string, "
        "country_code string"
    ),
    "feed_meetings": (
        "seq bigint, season_id bigint, year int, meeting_key bigint, circuit_key bigint, "
        "circuit_short_name string, country_name string, location string, date_start string"
    ),
    "feed_sessions": "seq bigint, meeting_key bigint, session_key bigint, session_name string",
    "feed_positions": (
        "seq bigint, session_key bigint, driver_number bigint, position int, recorded_at timestamp"
    ),
    "landed_files": (
        "file_id bigint, season_id bigint, kind string, request_key string, file_name string, "
        "status int, fetched_at timestamp, body string"
    ),
    "archive_constructors": ARCHIVE_CONSTRUCTORS.schema,
    "archive_drivers": ARCHIVE_DRIVERS.schema,
    "archive_tracks": ARCHIVE_TRACKS.schema,
    "archive_results": ARCHIVE_RESULTS.schema,
}
