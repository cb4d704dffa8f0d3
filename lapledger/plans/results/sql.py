"""DuckDB SQL equivalents of the season file analyses, run against the input tables."""

from lapledger.plans.feeds.sql import ENTRY_JSON, POINTS
from lapledger.plans.seasons.sql import CODE_DIMENSIONS, CODED_LINES, LOADED_FACTS


def parse_unsigned_int(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,4}}') THEN {column}::INTEGER END"


def _group(column: str, pattern: str, group_index: int) -> str:
    return f"nullif(regexp_extract({column}, '^{pattern}$', {group_index}), '')"


def lap_ms(column: str) -> str:
    minutes, seconds, fraction = (
        _group(column, r"(\d\d?):([0-5]\d)[.:](\d{1,3})", group_index)
        for group_index in (1, 2, 3)
    )
    return f"""({minutes}::BIGINT * 60000 + {seconds}::BIGINT * 1000
        + rpad({fraction}, 3, '0')::BIGINT)"""


MEETING_ENTRIES = f"""
WITH firsts AS (
    SELECT *, nullif({parse_unsigned_int("position")}, 0) AS place FROM ({LOADED_FACTS})
    WHERE track_code <> 'UNKNOWN' AND driver_code <> 'UNKNOWN'
    QUALIFY row_number() OVER (
        PARTITION BY fact_table, season_id, track_code, driver_code ORDER BY line_id) = 1
)
SELECT season_id, track_code, driver_code, if(r.id IS NULL, q.year, r.year) AS year,
       coalesce(r.constructor_code, q.constructor_code) AS constructor_code,
       q.place AS quali_position, r.starting_grid, r.place AS race_position,
       CASE WHEN r.id IS NULL THEN 'absent' WHEN r.place IS NOT NULL THEN 'classified'
            WHEN r.position = 'NC' THEN 'not_classified' WHEN r.position = 'DQ' THEN 'disqualified'
            ELSE 'other' END AS race_status,
       q.place::BIGINT - r.place AS positions_gained, r.starting_grid::BIGINT - r.place AS grid_gain
FROM (FROM firsts WHERE fact_table = 'qualifying_results') q
FULL JOIN (FROM firsts WHERE fact_table = 'race_results') r
USING (season_id, track_code, driver_code)"""

STANDINGS_FROM_FILES = f"""
WITH names AS ({CODE_DIMENSIONS})
SELECT season_id, driver_code, constructor_code, d.name AS driver_name, c.name AS constructor_name,
       count(*) AS finishes, count(*) FILTER (position <= 3) AS podium_count,
       min(position) AS best_finish, sum({POINTS})::BIGINT AS total_points
FROM (SELECT *, race_position AS position FROM ({MEETING_ENTRIES}))
JOIN names d ON d.kind = 'driver' AND d.code = driver_code
JOIN names c ON c.kind = 'constructor' AND c.code = constructor_code
WHERE position IS NOT NULL GROUP BY ALL"""

MEETINGS_FROM_FILES = f"""
WITH entries AS ({MEETING_ENTRIES}),
starts AS (
    SELECT season_id, 'track' AS kind, track_code AS code,
           min((fact_table <> 'race_results', line_id)) AS first_line
    FROM ({LOADED_FACTS}) WHERE driver_code <> 'UNKNOWN' GROUP BY ALL
), ids AS (
    SELECT season_id, kind, code,
           row_number() OVER (PARTITION BY season_id, kind ORDER BY first_line, code) AS id
    FROM (SELECT DISTINCT season_id, unnest(['track', 'driver', 'constructor']) AS kind,
                 unnest([track_code, driver_code, constructor_code]) AS code FROM entries)
    JOIN ({CODE_DIMENSIONS}) USING (kind, code) LEFT JOIN starts USING (season_id, kind, code)
), holders AS (
    SELECT e.season_id, track_code, list_name, position, d.id AS driver_id, c.id AS constructor_id
    FROM (SELECT *, unnest(['quali', 'race']) AS list_name,
                 unnest([quali_position, race_position]) AS position FROM entries) e
    JOIN ids d ON (d.season_id, d.kind, d.code) = (e.season_id, 'driver', driver_code)
    LEFT JOIN ids c
      ON (c.season_id, c.kind, c.code) = (e.season_id, 'constructor', constructor_code)
    QUALIFY d.id = min(d.id) OVER (PARTITION BY e.season_id, track_code, list_name, position)
), lists AS (
    SELECT season_id, track_code, list_name,
           '[' || string_agg({ENTRY_JSON}, ',' ORDER BY position) || ']' AS text
    FROM (SELECT season_id, track_code, list_name,
                 unnest(generate_series(1, max(position))) AS position
          FROM holders GROUP BY season_id, track_code, list_name)
    LEFT JOIN holders USING (season_id, track_code, list_name, position) GROUP BY ALL
)
SELECT season_id, id AS race_id, season_id || '-' || track_code AS meeting_key,
       track_code AS circuit_key, NULL::VARCHAR AS date, max(year) AS year,
       coalesce(max(text) FILTER (list_name = 'quali'), '[]') AS quali_positions,
       coalesce(max(text) FILTER (list_name = 'race'), '[]') AS race_positions
FROM entries
JOIN (SELECT season_id, code AS track_code, id FROM ids WHERE kind = 'track')
USING (season_id, track_code)
LEFT JOIN lists USING (season_id, track_code) GROUP BY season_id, id, track_code"""

GRID_DROP_RECOVERY = f"""
SELECT season_id, driver_code, count(*) AS drops,
       sum(starting_grid - quali_position)::BIGINT AS places_lost,
       max(starting_grid - quali_position)::BIGINT AS largest_drop,
       count(*) FILTER (race_position <= quali_position) AS recovered,
       avg(starting_grid - race_position) AS mean_grid_gain
FROM ({MEETING_ENTRIES}) WHERE starting_grid > quali_position GROUP BY ALL"""

TEAM_RELIABILITY = f"""
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY failure_rate) AS standing FROM (
    SELECT season_id, constructor_code, count(*) AS entries,
           count(*) FILTER (race_status = 'not_classified') AS not_classified,
           count(*) FILTER (race_status = 'disqualified') AS disqualified,
           not_classified / entries AS failure_rate,
           count(DISTINCT track_code) FILTER (failures_here >= 2) AS double_failures
    FROM (SELECT *, count(*) FILTER (race_status = 'not_classified') OVER (
                        PARTITION BY season_id, constructor_code, track_code) AS failures_here
          FROM ({MEETING_ENTRIES}))
    WHERE race_status <> 'absent' AND constructor_code <> 'UNKNOWN'
    GROUP BY season_id, constructor_code)"""

CONSTRUCTOR_NAME_HISTORY = f"""
SELECT constructor_code, team, count(*) AS facts, count(DISTINCT season_id) AS seasons,
       min(year) AS first_year, max(year) AS last_year, count(name) > 0 AS is_stored_name
FROM ({CODED_LINES})
LEFT JOIN ({CODE_DIMENSIONS}) ON kind = 'constructor' AND code = constructor_code AND name = team
WHERE constructor_code <> 'UNKNOWN' AND team IS NOT NULL GROUP BY constructor_code, team"""

QUALIFYING_LAP_TIMES = f"""
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY season_id, track) AS gap_ms FROM (
    SELECT line_id, season_id, track, driver, {lap_ms("q1")} AS q1_ms, {lap_ms("q2")} AS q2_ms,
           {lap_ms("q3")} AS q3_ms, least(q1_ms, q2_ms, q3_ms) AS best_ms
    FROM qualifying_lines WHERE track IS NOT NULL)"""

_LEADING, _MINUTES, _SECONDS = (
    _group("time_retired", r"(\d\d?)(?::([0-5]\d))?:([0-5]\d\.\d\d\d)", group_index)
    for group_index in (1, 2, 3)
)
_GAP = _group("time_retired", r"\+(\d{1,5}\.\d\d\d)", 1)
_LAPS_DOWN = _group("time_retired", r"\+(\d{1,3}) laps?", 1)

RACE_FINISH_TIMES = f"""
WITH decoded AS (
    SELECT *, {_LAPS_DOWN}::INTEGER AS laps_down, ({_GAP}::DECIMAL(9, 3) * 1000)::BIGINT AS behind,
           coalesce({_LEADING}::BIGINT * 60 + {_MINUTES}::BIGINT, {_LEADING}::BIGINT) * 60000
           + ({_SECONDS}::DECIMAL(9, 3) * 1000)::BIGINT AS own
    FROM race_lines WHERE track IS NOT NULL
)
SELECT line_id,
       CASE WHEN own IS NOT NULL THEN 'winner' WHEN behind IS NOT NULL THEN 'gap'
            WHEN laps_down IS NOT NULL THEN 'lapped'
            WHEN time_retired[:3] IN ('DNF', 'DNS', 'DSQ') THEN time_retired[:3]
            ELSE 'unknown' END AS outcome,
       laps_down, if(own IS NULL, behind, 0) AS gap_ms,
       coalesce(own, behind + arg_min(own, line_id) OVER meeting) AS total_ms
FROM decoded WINDOW meeting AS (PARTITION BY season_id, track)"""

TEAMMATE_PACE_GAPS = f"""
WITH cars AS (
    SELECT season_id, track, team, driver, {lap_ms("q1")} AS t1, {lap_ms("q2")} AS t2,
           {lap_ms("q3")} AS t3
    FROM qualifying_lines WHERE track IS NOT NULL AND driver IS NOT NULL AND team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, track, driver ORDER BY line_id) = 1
), gaps AS (
    SELECT season_id, team, a.driver AS driver1, b.driver AS driver2,
           coalesce(a.t3 - b.t3, a.t2 - b.t2, a.t1 - b.t1) AS gap
    FROM cars a JOIN cars b USING (season_id, track, team) WHERE a.driver < b.driver
)
SELECT season_id, team, driver1, driver2, count(*) AS meetings,
       count(*) FILTER (gap < 0) AS driver1_faster, median(gap)::DOUBLE AS median_gap_ms
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL"""

TRACK_LAP_RECORDS = f"""
SELECT track, row_number() OVER (PARTITION BY track ORDER BY lap_ms, line_id) AS place, driver,
       lap_ms, season_id, line_id
FROM (SELECT *, {lap_ms("fastest_lap_time")} AS lap_ms FROM race_lines
      WHERE track IS NOT NULL AND driver IS NOT NULL AND lap_ms IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY track, driver ORDER BY lap_ms, line_id) = 1)
QUALIFY place <= 3"""
