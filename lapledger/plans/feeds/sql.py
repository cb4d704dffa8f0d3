"""DuckDB SQL equivalents of the feed jobs, defined over the input tables."""

POINTS = "coalesce([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position], 0)"


def json_elements(json_expr: str) -> str:
    """Build SQL that extracts the elements of a JSON array, or yields null for any other input."""
    return f"""CASE WHEN json_valid({json_expr}) THEN
        CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') END END"""


def _json_integer(field: str, data_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(element ->> '$.{field}' AS {data_type}) END AS {field}"""


CONSTRUCTORS = """
SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY min(seq)) AS constructor_id,
       team_name AS constructor_name
FROM feed_drivers WHERE team_name <> '' GROUP BY season_id, team_name"""

SEASON_DRIVERS = f"""
SELECT d.season_id, driver_number AS driver_id, full_name AS driver_name, team_name, country_code,
       constructor_id
FROM feed_drivers d
LEFT JOIN ({CONSTRUCTORS}) c ON c.season_id = d.season_id AND constructor_name = team_name
WHERE driver_number IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY d.season_id, driver_number)"""

TRACKS = """
SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY seq) AS track_id,
       circuit_short_name AS track_name, circuit_key::VARCHAR AS circuit_key, country_name, location
FROM feed_meetings"""

CHOSEN_SESSIONS = """
SELECT meeting_key, wanted,
       first(s.session_key ORDER BY seq) FILTER (contains(s.session_name, wanted)) AS session_key,
       first(s.session_name ORDER BY seq) FILTER (contains(s.session_name, wanted)) AS session_name,
       count(*) FILTER (contains(s.session_name, wanted)) AS matches,
       first(s.session_key ORDER BY seq) FILTER (s.session_name = wanted) AS exact_session_key
FROM (SELECT *, unnest(['Qualifying', 'Race']) AS wanted FROM feed_sessions) s
GROUP BY meeting_key, wanted"""

FINAL_POSITIONS = """
SELECT session_key, driver_number, last(position ORDER BY seq) AS position, min(seq) AS first_seq,
       max(seq) AS last_seq, count(DISTINCT seq) AS updates
FROM feed_positions WHERE driver_number IS NOT NULL GROUP BY session_key, driver_number"""

POSITION_HOLDERS = f"""
SELECT session_key, position, driver_number, count(*) OVER slot AS claims
FROM ({FINAL_POSITIONS}) WHERE position >= 1
WINDOW slot AS (PARTITION BY session_key, position)
QUALIFY first_seq = max(first_seq) OVER slot"""

_SLOTS = f"""
WITH holders AS ({POSITION_HOLDERS})
SELECT * FROM (
    SELECT session_key, unnest(generate_series(1, max(position))) AS position
    FROM holders GROUP BY session_key
) LEFT JOIN holders USING (session_key, position)"""

RANKED_LISTS = f"""
SELECT session_key,
       coalesce(list(driver_number ORDER BY position) FILTER (position > 0), []) AS drivers,
       count(position) - count(driver_number) AS holes,
       coalesce(sum(claims - 1), 0)::BIGINT AS displaced
FROM (SELECT DISTINCT session_key FROM feed_positions) LEFT JOIN ({_SLOTS}) USING (session_key)
GROUP BY session_key"""

MEETING_SLOTS = f"""
SELECT m.seq, m.season_id, meeting_key, wanted, position, driver_number AS driver_id,
       constructor_id, driver_name, team_name
FROM feed_meetings m
JOIN ({CHOSEN_SESSIONS}) USING (meeting_key)
JOIN ({_SLOTS}) USING (session_key)
LEFT JOIN ({SEASON_DRIVERS}) d ON d.season_id = m.season_id AND d.driver_id = driver_number"""

ENTRY_JSON = """coalesce(
    '{"driver_id":' || driver_id || coalesce(',"constructor_id":' || constructor_id, '') || '}',
    'null')"""

BUILT_MEETINGS = f"""
WITH lists AS (
    SELECT seq, wanted, '[' || string_agg({ENTRY_JSON}, ',' ORDER BY position) || ']' AS text
    FROM ({MEETING_SLOTS}) GROUP BY seq, wanted
)
SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY m.seq) AS race_id,
       meeting_key::VARCHAR AS meeting_key, circuit_key::VARCHAR AS circuit_key,
       date_start AS date, year,
       coalesce(q.text, '[]') AS quali_positions, coalesce(r.text, '[]') AS race_positions
FROM feed_meetings m
LEFT JOIN lists q ON q.seq = m.seq AND q.wanted = 'Qualifying'
LEFT JOIN lists r ON r.seq = m.seq AND r.wanted = 'Race'"""

_IS_NEW = "recorded_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'"

REFRESHED_MEETINGS = f"""
WITH old_updates AS (FROM feed_positions WHERE ({_IS_NEW}) IS NOT TRUE),
stored AS (WITH feed_positions AS (FROM old_updates) FROM ({BUILT_MEETINGS}))
SELECT season_id, race_id, fresh.quali_positions, fresh.race_positions,
       season_id IN (
           SELECT season_id FROM feed_meetings JOIN ({CHOSEN_SESSIONS}) USING (meeting_key)
           JOIN feed_positions USING (session_key) WHERE {_IS_NEW}) AS rebuilt,
       fresh.quali_positions <> stored.quali_positions
       OR fresh.race_positions <> stored.race_positions AS changed
FROM ({BUILT_MEETINGS}) fresh JOIN stored USING (season_id, race_id)"""

_BUILT_ENTRIES = f"""
SELECT season_id, race_id, if(wanted = 'Race', 'race_positions', 'quali_positions') AS list_name,
       position, driver_id, constructor_id
FROM ({MEETING_SLOTS}) JOIN (
    SELECT seq, row_number() OVER (PARTITION BY season_id ORDER BY seq) AS race_id
    FROM feed_meetings) USING (seq)
WHERE driver_id IS NOT NULL"""

REVISED_ENTRIES = f"""
WITH old_updates AS (FROM feed_positions WHERE ({_IS_NEW}) IS NOT TRUE),
stored AS (WITH feed_positions AS (FROM old_updates) FROM ({_BUILT_ENTRIES}))
SELECT season_id, race_id, list_name, position,
       CASE WHEN stored.driver_id IS NULL THEN 'filled' WHEN fresh.driver_id IS NULL THEN 'vacated'
            WHEN stored.driver_id = fresh.driver_id THEN 'other_team' ELSE 'other_driver'
       END AS change,
       stored.driver_id AS old_driver_id, stored.constructor_id AS old_constructor_id,
       fresh.driver_id AS new_driver_id, fresh.constructor_id AS new_constructor_id,
       if(list_name = 'race_positions', {POINTS}, 0)::BIGINT AS points_moved
FROM ({_BUILT_ENTRIES}) fresh FULL JOIN stored USING (season_id, race_id, list_name, position)
WHERE stored.driver_id IS DISTINCT FROM fresh.driver_id
   OR stored.constructor_id IS DISTINCT FROM fresh.constructor_id"""

STANDINGS_FROM_FEEDS = f"""
SELECT season_id, driver_id, driver_name, team_name AS constructor_name, count(*) AS races,
       count(*) FILTER (position <= 3) AS podium_count, sum({POINTS})::BIGINT AS total_points
FROM ({MEETING_SLOTS}) WHERE wanted = 'Race' AND constructor_id IS NOT NULL GROUP BY ALL"""

RESPONSE_ELEMENTS = f"""
SELECT * EXCLUDE (elements), {_json_integer("driver_number")},
       {_json_integer("position", "INTEGER")}
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM (SELECT file_id, season_id, kind, request_key, {json_elements("body")} AS elements
          FROM landed_files WHERE status = 200))"""

_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"

POSITION_RESPONSE_ROWS = f"""
SELECT file_id, element_no, request_key, driver_number, position,
       CASE WHEN regexp_full_match(element ->> '$.date', '{_INSTANT}')
            THEN TRY_CAST(element ->> '$.date' AS TIMESTAMPTZ) END AS recorded_at
FROM ({RESPONSE_ELEMENTS}) WHERE kind = 'position'"""

# CTEs over the responses shadow the four feed tables, with every key prefixed by the season ID.
MEETINGS_BUILT_FROM_RESPONSES = f"""
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY file_id, element_no) AS seq, season_id || '/' AS prefix
    FROM ({RESPONSE_ELEMENTS})
    WHERE json_type(element) = 'OBJECT' AND file_id IN (
        SELECT max(file_id) FROM landed_files WHERE status = 200
        GROUP BY season_id, kind, request_key)
), feed_drivers AS (
    SELECT seq, season_id, driver_number, element ->> 'full_name' AS full_name,
           element ->> 'team_name' AS team_name, element ->> 'country_code' AS country_code
    FROM records WHERE kind = 'drivers' AND request_key IS NULL
), feed_meetings AS (
    SELECT * REPLACE (prefix || meeting_key AS meeting_key) FROM (
        SELECT seq, season_id, prefix, {_json_integer("year", "INTEGER")},
               {_json_integer("meeting_key")}, {_json_integer("circuit_key")},
               element ->> 'date_start' AS date_start
        FROM records WHERE kind = 'meetings' AND request_key IS NULL)
), feed_sessions AS (
    SELECT * REPLACE (prefix || session_key AS session_key) FROM (
        SELECT seq, prefix, prefix || request_key AS meeting_key, {_json_integer("session_key")},
               element ->> 'session_name' AS session_name
        FROM records WHERE kind = 'sessions')
), feed_positions AS (
    SELECT seq, prefix || request_key AS session_key, driver_number, position
    FROM records WHERE kind = 'position'
)
SELECT * REPLACE (string_split(meeting_key, '/')[2] AS meeting_key) FROM ({BUILT_MEETINGS})"""

PUBLISHED_ROW_COUNTS = f"""
WITH built AS (
    SELECT 'constructors' AS table_name, season_id, false AS is_rejected FROM ({CONSTRUCTORS})
    UNION ALL SELECT 'drivers', season_id, driver_name IS NULL FROM ({SEASON_DRIVERS})
    UNION ALL SELECT 'tracks', season_id, track_name IS NULL OR circuit_key IS NULL FROM ({TRACKS})
    UNION ALL
    SELECT 'race_results', season_id,
           meeting_key IS NULL OR circuit_key IS NULL OR date_start IS NULL OR year IS NULL
    FROM feed_meetings
), archived AS (
    SELECT 'constructors', season_id, false FROM archive_constructors
    UNION ALL SELECT 'drivers', season_id, false FROM archive_drivers
    UNION ALL SELECT 'tracks', season_id, false FROM archive_tracks
    UNION ALL SELECT 'race_results', season_id, false FROM archive_results
)
SELECT table_name, season_id, count(*) FILTER (NOT is_rejected) AS stored_rows,
       count(*) FILTER (is_rejected) AS rejected_rows
FROM (FROM built UNION ALL FROM archived WHERE season_id NOT IN (
    SELECT season_id FROM feed_drivers UNION SELECT season_id FROM feed_meetings))
GROUP BY ALL"""

FILTERED_MEETINGS = """
SELECT request_no, seq, season_id, year, meeting_key, circuit_short_name, date_start
FROM (VALUES (1, 2023, NULL), (2, 2023, 'Monaco'), (3, NULL, 'Monaco'))
     AS requests(request_no, wanted_year, wanted_track)
JOIN feed_meetings
  ON (wanted_year IS NULL OR year = wanted_year)
 AND (wanted_track IS NULL OR circuit_short_name = wanted_track)"""
