"""DuckDB SQL equivalents of the individual steps, defined over the input tables."""

from lapledger.plans.feeds import sql as feeds
from lapledger.plans.reports import sql as reports
from lapledger.plans.seasons import sql as seasons

CODE_FILE_ROWS = seasons.CODE_FILE_ROWS

ALL_RESULT_LINES = """
SELECT 'qualifying' AS kind, * FROM qualifying_lines
UNION ALL BY NAME SELECT 'race' AS kind, * FROM race_lines"""

FILE_YEARS = f"SELECT DISTINCT file_name, year FROM ({seasons.RESULT_LINES})"

CONVERTED_GRID_SLOTS = f"""
SELECT line_id, starting_grid, {seasons.GRID_SLOT} AS grid_slot FROM race_lines"""

REJECTED_RACE_LINES = f"""
SELECT *, 'bad_starting_grid' AS reason FROM race_lines
WHERE starting_grid IS NOT NULL AND {seasons.GRID_SLOT} IS NULL"""

LAST_CODES = (
    f"FROM ({seasons.NAME_CODES}) WHERE kind IN ('driver', 'constructor', 'track')"
)

EFFECTIVE_CODES = (
    f"SELECT kind, name, if(code <> '', code, 'UNKNOWN') AS code FROM ({LAST_CODES})"
)

DIMENSION_ROWS = seasons.CODE_DIMENSIONS

LOOKED_UP_NAMES = f"""
SELECT fact_table, line_id, track, track_code, driver, driver_code, team, constructor_code
FROM ({seasons.CODED_LINES})"""

QUALIFYING_FACTS = f"""
SELECT * EXCLUDE (fact_table, id, starting_grid) FROM ({seasons.LOADED_FACTS})
WHERE fact_table = 'qualifying_results'"""

RACE_FACTS = f"""
SELECT * EXCLUDE (fact_table, id) FROM ({seasons.LOADED_FACTS}) WHERE fact_table = 'race_results'"""

RACE_FACT_IDS = f"""
SELECT line_id, id FROM ({seasons.LOADED_FACTS}) WHERE fact_table = 'race_results'"""

APPENDED_FACTS = f"""
SELECT fact_table, year, count(*) AS facts, min(id) AS first_id, max(id) AS last_id
FROM ({seasons.LOADED_FACTS}) GROUP BY ALL"""

INSERT_OUTCOMES = f"""
SELECT kind, code, name, first_line = min(first_line) OVER (PARTITION BY kind, code) AS is_stored
FROM ({LAST_CODES}) WHERE code IS NOT NULL AND name IS NOT NULL"""

DRIVER_RESPONSE_ROWS = f"""
SELECT file_id, season_id, request_key, element_no, driver_number,
       element ->> 'full_name' AS full_name, element ->> 'team_name' AS team_name,
       element ->> 'country_code' AS country_code
FROM ({feeds.RESPONSE_ELEMENTS}) WHERE kind = 'drivers'"""

PASSED_OVER_RESPONSES = f"""
SELECT file_id, season_id, kind, request_key, if(status = 200, 'unreadable', 'failed') AS reason
FROM landed_files
WHERE kind IN ('drivers', 'meetings', 'sessions', 'position')
  AND (status IS DISTINCT FROM 200 OR {feeds.json_elements("body")} IS NULL)"""

DRIVER_RECORDS = """
SELECT * RENAME (driver_number AS driver_id, full_name AS driver_name) FROM feed_drivers"""

RECORDS_WITH_TEAM = f"{DRIVER_RECORDS} WHERE team_name <> ''"

FIRST_TEAM_MENTIONS = f"""
SELECT season_id, team_name, min(seq) AS first_seq FROM ({RECORDS_WITH_TEAM}) GROUP BY ALL"""

REQUESTED_MEETINGS = "FROM feed_meetings WHERE year = 2023"

NUMBERED_MEETINGS = """
SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY seq) AS meeting_no FROM feed_meetings
"""

TRACK_RECORDS = feeds.TRACKS

SESSION_NAME_MATCHES = """
SELECT DISTINCT session_name, session_name LIKE '%Qualifying%' AS is_qualifying,
       session_name LIKE '%Race%' AS is_race
FROM feed_sessions"""

USED_SESSIONS = f"""
SELECT meeting_key, wanted, session_key FROM ({feeds.CHOSEN_SESSIONS}) WHERE session_key IS NOT NULL
"""

MEETING_UPDATES = f"""
SELECT season_id, meeting_key, wanted, session_key, seq, driver_number, position
FROM (SELECT DISTINCT season_id, meeting_key FROM feed_meetings)
JOIN ({USED_SESSIONS}) USING (meeting_key) JOIN feed_positions USING (session_key)"""

POSITION_SLOTS = feeds.POSITION_HOLDERS

ENTRIES_WITH_CONSTRUCTOR = f"""
SELECT DISTINCT season_id, meeting_key, wanted, position::INTEGER AS position, driver_id,
       constructor_id
FROM ({feeds.MEETING_SLOTS}) WHERE driver_id IS NOT NULL"""

MEETING_RECORDS = feeds.BUILT_MEETINGS

NEW_ARCHIVE_STORE = """
SELECT table_name, season_id, count(*) AS stored_rows FROM (
    SELECT 'constructors' AS table_name, season_id FROM archive_constructors
    UNION ALL SELECT 'drivers', season_id FROM archive_drivers
    UNION ALL SELECT 'tracks', season_id FROM archive_tracks
    UNION ALL SELECT 'race_results', season_id FROM archive_results)
GROUP BY ALL"""

_RACE_LISTS = f"""
SELECT season_id, race_id, len({feeds.json_elements("race_positions")})::INTEGER AS slots,
       if(slots = 0, 0, entries)::INTEGER AS entries, if(slots = 0, [], ids) AS driver_ids,
       if(slots = 0, '[]', text) AS tidied
FROM archive_results LEFT JOIN (
    SELECT season_id, race_id, count(*) FILTER (json_type(element) = 'OBJECT') AS entries,
           list(driver_id ORDER BY position) AS ids,
           '[' || string_agg(if(json_type(element) = 'OBJECT', '{{' || concat_ws(',',
               '"driver_id":' || driver_id, '"constructor_id":' || constructor_id) || '}}', 'null'),
               ',' ORDER BY position) || ']' AS text
    FROM ({reports.list_elements("race_positions")}) GROUP BY season_id, race_id
) USING (season_id, race_id)"""

DECODED_LIST_SIZES = f"SELECT season_id, race_id, slots, entries FROM ({_RACE_LISTS})"

LISTED_DRIVER_IDS = f"SELECT season_id, race_id, driver_ids FROM ({_RACE_LISTS})"

TIDIED_LISTS = (
    f"SELECT season_id, race_id, tidied AS race_positions FROM ({_RACE_LISTS})"
)

RACE_ENTRIES = f"""
SELECT season_id, race_id, position, driver_id, constructor_id FROM ({reports.RACE_ENTRIES})"""

PODIUM_ENTRIES = f"{RACE_ENTRIES} WHERE position <= 3"

NAMED_ENTRIES = f"""
SELECT season_id, race_id, position, driver_name, constructor_name {reports.NAMED_ENTRIES}"""

SCORED_ENTRIES = f"SELECT *, {feeds.POINTS}::BIGINT AS points FROM ({RACE_ENTRIES})"

POINTS_BY_POSITION = f"""
SELECT position, count(*) AS finishes, points FROM ({SCORED_ENTRIES}) GROUP BY ALL"""

SCALE_PAYOUT = f"""
SELECT position, points, sum(points)::BIGINT AS paid
FROM ({SCORED_ENTRIES}) WHERE position <= 10 GROUP BY ALL"""

MEETING_TRACKS = f"""
SELECT season_id, race_id, track_id, track_name, country_name
FROM archive_results JOIN ({reports.CIRCUITS}) USING (season_id, circuit_key)"""

MEETINGS_AT_TRACK = f"{MEETING_TRACKS} WHERE track_name = 'Monaco'"

MEETINGS_BY_COUNTRY = f"{MEETING_TRACKS} ORDER BY country_name NULLS LAST, track_name"

POSITION_PAIRS = f"""
SELECT season_id, race_id, driver_id, quali_position, race_position FROM ({reports.PAIRED_ENTRIES})
"""

POSITION_CHANGES = f"""
SELECT season_id, race_id, driver_id, quali_position - race_position AS positions_gained
FROM ({POSITION_PAIRS})"""

QUALIFYING_AGAINST_RACE = f"""
SELECT * EXCLUDE (season_id, race_id) FROM ({reports.TRACK_POSITION_CHANGES})"""

SINGLE_DUELS = reports.TEAMMATE_PAIRS

DUEL_WINNERS = f"""
SELECT season_id, race_id, driver1, driver2, if(position1 < position2, driver1, driver2) AS ahead
FROM ({SINGLE_DUELS})"""


def _aggregate_by_car_season(agg_expr: str) -> str:
    return (
        f"SELECT season_id, driver_id, {agg_expr} FROM ({SCORED_ENTRIES}) GROUP BY ALL"
    )


SEASON_FINISHES = _aggregate_by_car_season("count(*) AS finishes")
SEASON_WINS = _aggregate_by_car_season("count(*) FILTER (position = 1) AS wins")
SEASON_BESTS = _aggregate_by_car_season("min(position) AS best_finish")
RACES_BEST_FIRST = _aggregate_by_car_season(
    "list(race_id ORDER BY position, race_id) AS race_ids"
)
SEASON_POINTS = _aggregate_by_car_season("sum(points)::BIGINT AS points")
SEASONS_BY_POINTS = (
    f"FROM ({SEASON_POINTS}) ORDER BY points DESC, season_id, driver_id NULLS LAST"
)
BEST_SEASONS = f"{SEASONS_BY_POINTS} LIMIT 10"
