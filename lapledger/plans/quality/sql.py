"""DuckDB SQL equivalents of the data quality checks, run against the input tables."""

from lapledger.plans.feeds.sql import (
    CHOSEN_SESSIONS,
    FINAL_POSITIONS,
    POINTS,
    json_elements,
)
from lapledger.plans.reports.sql import QUALIFYING_ENTRIES, RACE_ENTRIES, list_elements
from lapledger.plans.results.sql import parse_unsigned_int
from lapledger.plans.seasons.sql import CSV_ROWS, NAME_CODES, RESULT_LINES

DOWNLOAD_AUDIT = f"""
WITH requests AS (
    SELECT max(file_id) AS last_file_id, season_id, kind, request_key, count(*) AS attempts,
           count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
           max(file_id) FILTER (status = 200) AS used_file_id
    FROM landed_files GROUP BY season_id, kind, request_key
), sizes AS (
    SELECT file_id AS used_file_id,
           if(kind IN ('drivers', 'meetings', 'sessions', 'position'),
              len({json_elements("body")}), coalesce(csv_rows, 0)) AS records
    FROM landed_files
    LEFT JOIN (SELECT file_id, count(*) AS csv_rows FROM ({CSV_ROWS}) GROUP BY ALL) USING (file_id)
)
SELECT requests.*,
       CASE WHEN requests.used_file_id IS NULL THEN 'missing' WHEN records IS NULL THEN 'unreadable'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS outcome, records
FROM requests LEFT JOIN sizes USING (used_file_id)"""


def _unmatched_check_sql(check_name: str, table: str, ref_table: str, key: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked,
           count(*) FILTER (NOT EXISTS (FROM {ref_table} o WHERE o.{key} = t.{key})) AS failed
    FROM {table} t"""


FEED_INTEGRITY_CHECKS = f"""
{_unmatched_check_sql("meeting_without_sessions", "feed_meetings", "feed_sessions", "meeting_key")}
UNION ALL {_unmatched_check_sql("session_without_meeting", "feed_sessions", "feed_meetings", "meeting_key")}
UNION ALL {_unmatched_check_sql("session_without_updates", "feed_sessions", "feed_positions", "session_key")}
UNION ALL {_unmatched_check_sql("update_without_session", "feed_positions", "feed_sessions", "session_key")}
UNION ALL
SELECT 'update_without_position', count(*), count(*) FILTER (coalesce(position, 0) < 1)
FROM feed_positions
UNION ALL
SELECT 'update_without_driver', count(*), count(*) FILTER (NOT EXISTS (
    FROM feed_sessions s JOIN feed_meetings USING (meeting_key)
    JOIN feed_drivers d USING (season_id)
    WHERE s.session_key = p.session_key AND d.driver_number = p.driver_number))
FROM feed_positions p
WHERE session_key IN (SELECT session_key FROM feed_sessions JOIN feed_meetings USING (meeting_key))
"""

RESULT_FILE_CHECKS = f"""
SELECT *, repeated_drivers + repeated_numbers + repeated_positions + missing_positions = 0
              AS is_clean
FROM (
    SELECT replace(fact_table, '_results', '') AS source, season_id, track, count(*) AS line_count,
           count(driver) - count(DISTINCT driver) AS repeated_drivers,
           count(car_no) - count(DISTINCT car_no) AS repeated_numbers,
           count(*) FILTER (place IS NULL) AS unranked,
           count(place) - count(DISTINCT place) AS repeated_positions,
           coalesce(max(place) - count(DISTINCT place), 0) AS missing_positions
    FROM (SELECT *, nullif({parse_unsigned_int("position")}, 0) AS place FROM ({RESULT_LINES}))
    WHERE track IS NOT NULL GROUP BY ALL)"""

AWARDED_POINTS_CHECK = f"""
SELECT season_id, driver, count(*) AS races, sum({POINTS})::BIGINT AS scale_points,
       coalesce(sum(awarded), 0)::BIGINT AS awarded_points,
       count(*) - count(awarded) AS unreadable, count(*) FILTER (awarded <> {POINTS}) AS differing,
       awarded_points - scale_points AS difference
FROM (SELECT season_id, driver, {parse_unsigned_int("position")} AS position,
             {parse_unsigned_int("points")} AS awarded
      FROM race_lines WHERE track IS NOT NULL AND driver IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY season_id, track, driver ORDER BY line_id) = 1)
GROUP BY season_id, driver"""

FEED_AGAINST_FILES = f"""
WITH feed AS (
    SELECT season_id, circuit_short_name AS track, driver_number AS car, position
    FROM (FROM feed_meetings WHERE circuit_short_name IS NOT NULL
          QUALIFY seq = min(seq) OVER (PARTITION BY season_id, circuit_short_name))
    JOIN ({CHOSEN_SESSIONS}) USING (meeting_key) JOIN ({FINAL_POSITIONS}) USING (session_key)
    WHERE wanted = 'Race'
), files AS (
    SELECT season_id, track, ({parse_unsigned_int("car_no")})::BIGINT AS car, position
    FROM race_lines WHERE track IS NOT NULL AND car IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, track, car ORDER BY line_id) = 1
)
SELECT season_id, track, car, feed.position AS feed_position, files.position AS file_position,
       CASE WHEN files.car IS NULL THEN 'feed_only' WHEN feed.car IS NULL THEN 'file_only'
            WHEN {parse_unsigned_int("files.position")} IS NULL THEN 'unranked'
            WHEN {parse_unsigned_int("files.position")} = feed.position THEN 'same'
            ELSE 'different' END AS verdict
FROM feed FULL JOIN files USING (season_id, track, car)
WHERE season_id IN (SELECT season_id FROM race_lines INTERSECT SELECT season_id FROM feed_meetings)
"""

LIST_ENTRIES = f"""
SELECT season_id, race_id, list_name, position, year, driver_id, constructor_id
FROM (SELECT 'qualifying' AS list_name, * {QUALIFYING_ENTRIES}
      UNION ALL SELECT 'race', * {RACE_ENTRIES})"""

ARCHIVE_INTEGRITY_CHECKS = f"""
WITH calendar AS (
    SELECT season_id, count(*) AS meetings,
           count(*) - count(DISTINCT meeting_key) AS repeated_meetings,
           count(*) FILTER (NOT EXISTS (
               FROM archive_tracks t
               WHERE t.season_id = r.season_id AND t.circuit_key = r.circuit_key)) AS without_track
    FROM archive_results r GROUP BY season_id
), listed AS (
    SELECT season_id, count(*) AS entries, count(DISTINCT (race_id, list_name)) AS filled_lists,
           count(*) - count(driver_name) AS unknown_drivers,
           count(*) - count(constructor_name) AS unknown_constructors
    FROM ({LIST_ENTRIES})
    LEFT JOIN archive_drivers USING (season_id, driver_id)
    LEFT JOIN archive_constructors USING (season_id, constructor_id) GROUP BY season_id
), gaps AS (
    SELECT season_id, count(*) AS holes
    FROM ({list_elements("quali_positions")} UNION ALL {list_elements("race_positions")})
    WHERE coalesce(json_type(element), 'NULL') = 'NULL' GROUP BY season_id
)
SELECT calendar.*, coalesce(entries, 0) AS entries, coalesce(holes, 0) AS holes,
       2 * meetings - coalesce(filled_lists, 0) AS empty_lists,
       coalesce(unknown_drivers, 0) AS unknown_drivers,
       coalesce(unknown_constructors, 0) AS unknown_constructors
FROM calendar LEFT JOIN listed USING (season_id) LEFT JOIN gaps USING (season_id)"""

UNMAPPED_NAMES = f"""
SELECT kind, name, if(first_line IS NULL, 'not_listed', 'blank_code') AS reason,
       count(*) AS line_count, count(DISTINCT season_id) AS seasons
FROM (SELECT season_id, unnest(['track', 'driver', 'constructor']) AS kind,
             unnest([track, driver, team]) AS name FROM ({RESULT_LINES}))
LEFT JOIN ({NAME_CODES}) USING (kind, name)
WHERE name IS NOT NULL AND coalesce(code, '') = '' GROUP BY ALL"""

ALIAS_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT kind, name, code FROM code_lines WHERE name <> '' AND code <> ''
), reach(kind, name, other) AS (
    SELECT kind, name, name FROM links
    UNION
    SELECT r.kind, r.name, b.name
    FROM reach r JOIN links a ON a.kind = r.kind AND a.name = r.other
    JOIN links b ON b.kind = a.kind AND b.code = a.code
)
SELECT r.kind, r.name, min(code) AS group_code, count(DISTINCT other) AS name_count,
       count(DISTINCT code) AS code_count
FROM reach r JOIN links l ON l.kind = r.kind AND l.name = r.other GROUP BY ALL"""
