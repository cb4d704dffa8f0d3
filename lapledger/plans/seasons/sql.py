"""DuckDB SQL queries that reproduce the results of the season jobs from the input tables."""

from lapledger.plans.feeds.sql import MEETING_SLOTS

FILE_YEAR = "TRY_CAST(regexp_extract(file_name, 'Formula1_([0-9]{4})', 1) AS INTEGER)"

GRID_SLOT = """
CASE WHEN regexp_full_match(starting_grid, ' *[+-]?[0-9]+ *')
     THEN TRY_CAST(trim(starting_grid) AS INTEGER) END"""

NAME_CODES = """
SELECT kind, name, code, line_id, min(line_id) OVER same_name AS first_line
FROM code_lines
WINDOW same_name AS (PARTITION BY kind, name)
QUALIFY line_id = max(line_id) OVER same_name"""

RESULT_LINES = f"""
SELECT *, {FILE_YEAR} AS year, {GRID_SLOT} AS grid_slot,
       starting_grid IS NOT NULL AND grid_slot IS NULL AS is_rejected
FROM (
    SELECT 'qualifying_results' AS fact_table, *,
           coalesce(track, position, car_no, driver, team, q1, q2, q3, laps) IS NULL AS is_blank
    FROM qualifying_lines
    UNION ALL BY NAME
    SELECT 'race_results' AS fact_table, *,
           coalesce(track, position, car_no, driver, team, starting_grid, laps, time_retired,
                    points, set_fastest_lap, fastest_lap_time) IS NULL AS is_blank
    FROM race_lines)"""

CODED_LINES = f"""
WITH codes AS ({NAME_CODES})
SELECT l.*, row_number() OVER (PARTITION BY fact_table ORDER BY l.line_id) AS id,
       coalesce(nullif(t.code, ''), 'UNKNOWN') AS track_code,
       coalesce(nullif(d.code, ''), 'UNKNOWN') AS driver_code,
       coalesce(nullif(c.code, ''), 'UNKNOWN') AS constructor_code
FROM ({RESULT_LINES}) l
LEFT JOIN codes t ON t.kind = 'track' AND t.name IS NOT DISTINCT FROM l.track
LEFT JOIN codes d ON d.kind = 'driver' AND d.name IS NOT DISTINCT FROM l.driver
LEFT JOIN codes c ON c.kind = 'constructor' AND c.name IS NOT DISTINCT FROM l.team
WHERE NOT is_blank AND NOT is_rejected"""

LOADED_FACTS = f"""
SELECT fact_table, id, line_id, season_id, year, track_code, driver_code, constructor_code,
       position, grid_slot AS starting_grid
FROM ({CODED_LINES})"""

FACTS_LOADED_TWICE = f"""
WITH facts AS ({LOADED_FACTS})
SELECT * FROM facts
UNION ALL
SELECT * REPLACE (id + count(*) OVER (PARTITION BY fact_table) AS id) FROM facts"""

FACTS_WITH_LAST_YEAR_RELOADED = f"""
WITH facts AS ({LOADED_FACTS})
SELECT * REPLACE (
    CASE WHEN year = (SELECT max(year) FROM facts)
         THEN count(*) OVER (PARTITION BY fact_table)
              + row_number() OVER (PARTITION BY fact_table, year ORDER BY line_id)
         ELSE id END AS id)
FROM facts"""

FACTS_FILLED_FROM_FEEDS = f"""
WITH loaded AS ({LOADED_FACTS}), known AS (FROM ({NAME_CODES}) WHERE code NOT IN ('', 'UNKNOWN')),
firsts AS (
    SELECT seq, year, code AS track_code
    FROM feed_meetings JOIN known ON kind = 'track' AND name = circuit_short_name
    QUALIFY seq = min(seq) OVER (PARTITION BY season_id, code)
), offered AS (
    SELECT lower(wanted) || '_results' AS fact_table, season_id, seq, year, track_code, position,
           coalesce(d.code, 'UNKNOWN') AS driver_code,
           coalesce(c.code, 'UNKNOWN') AS constructor_code
    FROM firsts JOIN ({MEETING_SLOTS}) USING (seq)
    LEFT JOIN known d ON d.kind = 'driver' AND d.name = driver_name
    LEFT JOIN known c ON c.kind = 'constructor' AND c.name = team_name
    WHERE driver_id IS NOT NULL
)
SELECT *, 'files' AS source FROM loaded
UNION ALL
SELECT fact_table,
       (SELECT count(*) FROM loaded WHERE loaded.fact_table = offered.fact_table)
           + row_number() OVER (PARTITION BY fact_table ORDER BY season_id, seq, position),
       NULL, season_id, year, track_code, driver_code, constructor_code, position::VARCHAR, NULL,
       'feeds'
FROM offered ANTI JOIN loaded USING (fact_table, season_id, track_code)"""

_KNOWN_KINDS = "kind IN ('driver', 'constructor', 'track')"

CODE_DIMENSIONS = f"""
SELECT kind, code, name
FROM ({NAME_CODES})
WHERE {_KNOWN_KINDS} AND code IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY first_line) = 1"""

REJECTED_ROWS = f"""
SELECT fact_table AS target_table, line_id, 'bad_starting_grid' AS reason, starting_grid AS detail
FROM ({RESULT_LINES}) WHERE is_rejected
UNION ALL
SELECT kind || 's', line_id, if(code IS NULL, 'null_code', 'null_name'),
       if(code IS NULL, name, code)
FROM ({NAME_CODES}) WHERE {_KNOWN_KINDS} AND (code IS NULL OR name IS NULL)"""

LOAD_COUNTS = f"""
SELECT fact_table AS target_table, file_name AS source,
       count(*) FILTER (is_blank) AS blank_rows, count(*) FILTER (NOT is_blank) AS attempted,
       count(*) FILTER (NOT is_blank AND NOT is_rejected) AS stored,
       count(*) FILTER (is_rejected) AS rejected, 0::BIGINT AS ignored
FROM ({RESULT_LINES}) GROUP BY fact_table, file_name
UNION ALL
SELECT kind || 's', kind, 0, count(*), count(DISTINCT code) FILTER (name IS NOT NULL),
       count(*) FILTER (code IS NULL OR name IS NULL),
       count(code) FILTER (name IS NOT NULL) - count(DISTINCT code) FILTER (name IS NOT NULL)
FROM ({NAME_CODES}) WHERE {_KNOWN_KINDS} GROUP BY kind"""

CSV_ROWS = r"""
WITH lines AS (
    SELECT * EXCLUDE (body, records), unnest(records) AS line,
           generate_subscripts(records, 1) AS line_no
    FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
          FROM landed_files
          WHERE status = 200 AND kind NOT IN ('drivers', 'meetings', 'sessions', 'position'))
), split AS (
    SELECT *, [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines
)
SELECT *, first(cells) OVER in_file AS header, row_number() OVER in_file - 1 AS row_no
FROM split WHERE list_count(cells) > 0
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY row_no > 0"""


def _cell(*headers: str) -> str:
    index_exprs = ", ".join(f"list_position(header, '{header}')" for header in headers)
    return f"cells[coalesce({index_exprs})]"


_RESULT_FILE_ROWS = f"""
SELECT file_id, row_no, kind, {FILE_YEAR} AS year, {_cell("Track")} AS track,
       {_cell("Position")} AS position, {_cell("No")} AS car_no, {_cell("Driver")} AS driver,
       {_cell("Team")} AS team, {_cell("Q1")} AS q1, {_cell("Q2")} AS q2, {_cell("Q3")} AS q3,
       {_cell("Starting Grid")} AS starting_grid, {_cell("Laps")} AS laps,
       {_cell("Time/Retired")} AS time_retired, {_cell("Points")} AS points,
       {_cell("Set Fastest Lap", "+1 Pt")} AS set_fastest_lap,
       {_cell("Fastest Lap Time", "Fastest Lap")} AS fastest_lap_time, season_id
FROM ({CSV_ROWS}) WHERE kind IN ('qualifying', 'race')"""

RESULT_FILE_ROWS = f"SELECT * EXCLUDE (season_id) FROM ({_RESULT_FILE_ROWS})"

CODE_FILE_ROWS = f"""
SELECT file_id, season_id, replace(kind, '_codes', '') AS kind, row_no AS line_id,
       {_cell("Unique Code")} AS code,
       CASE kind WHEN 'driver_codes' THEN {_cell("Driver Name")}
                 WHEN 'track_codes' THEN {_cell("Track Name")}
                 ELSE {_cell("Constructor Name")} END AS name
FROM ({CSV_ROWS}) WHERE kind IN ('driver_codes', 'constructor_codes', 'track_codes')"""

FACTS_LOADED_FROM_FILES = f"""
WITH used AS (SELECT max(file_id) FROM landed_files WHERE status = 200 GROUP BY season_id, kind),
codes AS (
    SELECT * FROM ({CODE_FILE_ROWS}) WHERE file_id IN (FROM used)
    QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY line_id DESC) = 1
)
SELECT l.kind || '_results' AS fact_table,
       row_number() OVER (PARTITION BY l.kind ORDER BY l.file_id, row_no) AS id,
       l.file_id, l.season_id, year, coalesce(t.code, 'UNKNOWN') AS track_code,
       coalesce(d.code, 'UNKNOWN') AS driver_code, coalesce(c.code, 'UNKNOWN') AS constructor_code,
       position, if(l.kind = 'race', {GRID_SLOT}, NULL) AS starting_grid
FROM ({_RESULT_FILE_ROWS}) l
LEFT JOIN codes t
  ON t.season_id = l.season_id AND t.kind = 'track' AND t.name IS NOT DISTINCT FROM track
LEFT JOIN codes d
  ON d.season_id = l.season_id AND d.kind = 'driver' AND d.name IS NOT DISTINCT FROM driver
LEFT JOIN codes c
  ON c.season_id = l.season_id AND c.kind = 'constructor' AND c.name IS NOT DISTINCT FROM team
WHERE l.file_id IN (FROM used)
  AND (l.kind = 'qualifying' OR starting_grid IS NULL OR {GRID_SLOT} IS NOT NULL)"""

DIMENSIONS_WITH_NEW_CODES = f"""
WITH downloaded AS (
    SELECT kind, code, name, file_id, min(line_id) OVER same_name AS first_line
    FROM ({CODE_FILE_ROWS})
    WINDOW same_name AS (PARTITION BY file_id, name)
    QUALIFY line_id = max(line_id) OVER same_name
)
SELECT kind, code, name, file_id
FROM (({CODE_DIMENSIONS}) UNION ALL BY NAME FROM downloaded)
WHERE code IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY file_id NULLS FIRST, first_line) = 1"""

MERGED_CLASSIFICATIONS = f"""
WITH entries AS (
    SELECT * FROM ({_RESULT_FILE_ROWS})
    WHERE kind = 'race' AND track IS NOT NULL AND driver IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, track, driver ORDER BY row_no) = 1
), compared AS (
    SELECT *, row_number() OVER editions > 1
              AND (position IS DISTINCT FROM lag(position) OVER editions
                   OR team IS DISTINCT FROM lag(team) OVER editions) AS is_revision
    FROM entries WINDOW editions AS (PARTITION BY season_id, track, driver ORDER BY file_id)
), last_editions AS (
    SELECT season_id, max(file_id) AS edition FROM landed_files
    WHERE kind = 'race' AND status = 200 GROUP BY season_id
)
SELECT season_id, track, driver, last(position ORDER BY file_id) AS position,
       last(team ORDER BY file_id) AS team, min(file_id) AS first_file_id,
       max(file_id) AS last_file_id, count(*) FILTER (is_revision) AS revisions,
       max(file_id) < max(edition) AS withdrawn
FROM compared JOIN last_editions USING (season_id) GROUP BY season_id, track, driver"""

DELIVERY_RECEIPT = f"""
WITH delivered AS (
    SELECT fact_table AS table_name, id::VARCHAR AS key, position AS text,
           'UNKNOWN' IN (track_code, driver_code, constructor_code) AS is_unknown
    FROM ({LOADED_FACTS})
    UNION ALL
    SELECT kind || 's', code, name, false FROM ({CODE_DIMENSIONS})
)
SELECT table_name, count(key) AS stored_rows, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (is_unknown) AS unknown_rows,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM unnest(['qualifying_results', 'race_results', 'drivers', 'constructors', 'tracks'])
     AS names(table_name)
LEFT JOIN delivered USING (table_name) GROUP BY table_name"""
