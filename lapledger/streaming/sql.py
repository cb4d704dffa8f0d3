"""DuckDB reference queries that compute the streaming jobs' final results from the input tables."""

from lapledger.plans.feeds.sql import (
    CHOSEN_SESSIONS,
    FINAL_POSITIONS,
    MEETING_SLOTS,
    POINTS,
    RESPONSE_ELEMENTS,
    json_elements,
)
from lapledger.plans.seasons.sql import LOADED_FACTS
from lapledger.plans.timeline.sql import VALID_UPDATES

_TIMESTAMPED_UPDATES = (
    "SELECT DISTINCT * FROM feed_positions WHERE recorded_at IS NOT NULL"
)

INGESTED_RACE_FACTS = f"""
SELECT * EXCLUDE (fact_table, id) FROM ({LOADED_FACTS}) WHERE fact_table = 'race_results'"""

CURRENT_RESPONSE_ROWS = f"""
SELECT season_id, request_key, element_no, file_id, driver_number, position
FROM ({RESPONSE_ELEMENTS}) WHERE file_id IN (
    SELECT max(file_id) FROM landed_files
    WHERE kind = 'position' AND status = 200 AND request_key IS NOT NULL
      AND {json_elements("body")} IS NOT NULL
    GROUP BY season_id, request_key)"""

CLEAN_UPDATES = f"""
SELECT DISTINCT session_key, driver_number, recorded_at, position FROM ({VALID_UPDATES})"""

LIVE_POSITIONS = """
SELECT session_key, driver_number, max(seq) AS last_seq, last(u.position ORDER BY seq) AS position,
       last(recorded_at ORDER BY seq) AS recorded_at,
       first(u.position ORDER BY seq) AS opening_position,
       min(u.position) FILTER (u.position >= 1) AS best_position
FROM feed_positions u WHERE driver_number IS NOT NULL GROUP BY session_key, driver_number"""

LIVE_PLACES_GAINED = f"""
WITH placed AS (
    FROM ({CHOSEN_SESSIONS}) JOIN ({FINAL_POSITIONS}) USING (session_key) WHERE position >= 1
)
SELECT meeting_key, driver_number, q.position AS quali_position, r.position AS race_position,
       q.position::BIGINT - r.position AS positions_gained
FROM placed q JOIN placed r USING (meeting_key, driver_number)
WHERE q.wanted = 'Qualifying' AND r.wanted = 'Race'"""

LIVE_STANDINGS = f"""
SELECT season_id, constructor_id, team_name AS constructor_name, count(*) AS entries,
       sum({POINTS})::BIGINT AS total_points
FROM ({MEETING_SLOTS}) WHERE wanted = 'Race' AND constructor_id IS NOT NULL GROUP BY ALL"""

UPDATE_RATES = f"""
SELECT session_key, time_bucket(INTERVAL 5 MINUTES, recorded_at) - earlier AS window_start,
       count(*) AS updates, count(DISTINCT driver_number) AS drivers,
       count(*) FILTER (coalesce(position, 0) < 1) AS bad_positions
FROM (SELECT *, to_minutes(unnest([0, 5])) AS earlier FROM ({_TIMESTAMPED_UPDATES})) GROUP BY ALL"""

FEED_BURSTS = f"""
WITH marked AS (
    SELECT *, recorded_at - lag(recorded_at) OVER in_time > INTERVAL 10 MINUTES AS opens
    FROM ({_TIMESTAMPED_UPDATES}) WINDOW in_time AS (PARTITION BY session_key ORDER BY recorded_at)
)
SELECT session_key, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS updates
FROM (SELECT *, count(*) FILTER (opens) OVER in_time AS burst
      FROM marked WINDOW in_time AS (PARTITION BY session_key ORDER BY recorded_at))
GROUP BY session_key, burst"""
