"""Equivalent DuckDB SQL for the reports, run against the input tables."""

from lapledger.plans.feeds.sql import CONSTRUCTORS, POINTS, TRACKS, json_elements


def _entry_id(field: str) -> str:
    return f"""CASE WHEN regexp_full_match(element ->> '$.{field}', '-?[0-9]+')
        THEN TRY_CAST(element ->> '$.{field}' AS BIGINT) END AS {field}"""


def list_elements(column: str) -> str:
    """Return SQL that unnests a stored list column, including empty positions."""
    return f"""
    SELECT *, {_entry_id("driver_id")}, {_entry_id("constructor_id")} FROM (
        SELECT season_id, race_id, circuit_key, date, year, unnest(elements) AS element,
               generate_subscripts(elements, 1) AS position
        FROM (SELECT *, {json_elements(column)} AS elements FROM archive_results))"""


_IS_ENTRY = "json_type(element) = 'OBJECT'"
QUALIFYING_ENTRIES = f"FROM ({list_elements('quali_positions')}) WHERE {_IS_ENTRY}"
RACE_ENTRIES = f"FROM ({list_elements('race_positions')}) WHERE {_IS_ENTRY}"
DRIVER_ENTRIES = (
    f"FROM ({RACE_ENTRIES}) JOIN archive_drivers USING (season_id, driver_id)"
)
NAMED_ENTRIES = (
    f"{DRIVER_ENTRIES} JOIN archive_constructors USING (season_id, constructor_id)"
)

CIRCUITS = """
FROM archive_tracks QUALIFY track_id = min(track_id) OVER (PARTITION BY season_id, circuit_key)"""

PAIRED_ENTRIES = f"""
SELECT season_id, race_id, q.circuit_key, driver_id, q.constructor_id,
       q.position AS quali_position, r.position AS race_position
FROM ({QUALIFYING_ENTRIES}) q JOIN ({RACE_ENTRIES}) r USING (season_id, race_id, driver_id)"""

_POSITION_CHANGES = f"""
SELECT season_id, race_id, track_name, driver_name, constructor_name, quali_position,
       race_position, quali_position - race_position AS positions_gained
FROM ({PAIRED_ENTRIES})
JOIN archive_drivers USING (season_id, driver_id)
JOIN archive_constructors USING (season_id, constructor_id)
JOIN ({CIRCUITS}) USING (season_id, circuit_key)"""

CONSTRUCTOR_LIST = CONSTRUCTORS

TRACK_LIST = f"FROM ({TRACKS}) ORDER BY country_name NULLS LAST, track_name NULLS LAST"

DRIVER_ROSTER = """
SELECT d.season_id, driver_id, driver_name, team_name, constructor_name
FROM archive_drivers d
JOIN archive_constructors c ON c.season_id = d.season_id AND constructor_name = team_name
ORDER BY constructor_name, driver_name"""

RACE_CALENDAR = f"""
SELECT season_id, race_id, track_name, country_name, date
FROM archive_results JOIN ({CIRCUITS}) USING (season_id, circuit_key) ORDER BY date"""

TRACK_POSITION_CHANGES = (
    f"{_POSITION_CHANGES} WHERE track_name = 'Monaco' ORDER BY quali_position"
)

TOP_GAINERS = f"""
SELECT driver_name, constructor_name, track_name, quali_position, race_position, positions_gained
FROM ({_POSITION_CHANGES})
ORDER BY positions_gained DESC, driver_name, constructor_name, track_name, quali_position
LIMIT 10"""

PODIUM_COUNTS = f"""
SELECT driver_name, constructor_name, count(*) AS podium_count
{NAMED_ENTRIES} WHERE position <= 3 GROUP BY ALL ORDER BY podium_count DESC"""

DRIVER_STANDINGS = f"""
SELECT driver_name, constructor_name, sum({POINTS})::BIGINT AS total_points
{NAMED_ENTRIES} GROUP BY ALL ORDER BY total_points DESC"""

CONSTRUCTOR_STANDINGS = f"""
SELECT constructor_name, sum({POINTS})::BIGINT AS total_points
FROM ({RACE_ENTRIES}) JOIN archive_constructors USING (season_id, constructor_id)
GROUP BY ALL ORDER BY total_points DESC"""

BEST_FINISHES = f"""
SELECT driver_name, constructor_name, min(position) AS best_finish,
       list(track_name ORDER BY position, track_name) AS tracks
{NAMED_ENTRIES} JOIN ({CIRCUITS}) USING (season_id, circuit_key)
GROUP BY ALL ORDER BY best_finish, driver_name"""

TEAMMATE_PAIRS = f"""
WITH cars AS (FROM ({QUALIFYING_ENTRIES}) JOIN archive_drivers USING (season_id, driver_id))
SELECT season_id, race_id, one.constructor_id, one.driver_name AS driver1,
       two.driver_name AS driver2, one.position AS position1, two.position AS position2
FROM cars one JOIN cars two USING (season_id, race_id, team_name)
WHERE one.driver_id < two.driver_id"""

TEAMMATE_DUELS = f"""
SELECT constructor_name AS team, driver1, driver2,
       count(*) FILTER (position1 < position2) AS driver1_ahead,
       count(*) FILTER (position1 > position2) AS driver2_ahead
FROM ({TEAMMATE_PAIRS}) JOIN archive_constructors USING (season_id, constructor_id)
GROUP BY ALL ORDER BY team"""

_REPORTS = {
    "list_constructors": CONSTRUCTOR_LIST,
    "driver_roster": DRIVER_ROSTER,
    "list_tracks": TRACK_LIST,
    "race_calendar": RACE_CALENDAR,
    "track_position_changes": TRACK_POSITION_CHANGES,
    "top_gainers": TOP_GAINERS,
    "podium_counts": PODIUM_COUNTS,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "best_finish": BEST_FINISHES,
    "teammate_duels": TEAMMATE_DUELS,
}

REPORT_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _REPORTS.items()
)
