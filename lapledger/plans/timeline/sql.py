"""DuckDB SQL equivalents of the position log analyses, defined over the input tables."""

VALID_UPDATES = """
SELECT DISTINCT * FROM feed_positions
WHERE driver_number IS NOT NULL AND recorded_at IS NOT NULL AND position >= 1"""

_CAR_TIME_WINDOW = "PARTITION BY session_key, driver_number ORDER BY recorded_at, seq"
_UPDATES_WITH_PREVIOUS_POSITION = (
    f"SELECT *, lag(position) OVER ({_CAR_TIME_WINDOW}) AS held FROM ({VALID_UPDATES})"
)

POSITION_STINTS = f"""
SELECT session_key, driver_number, stint_no, position, min(recorded_at) AS started_at,
       lead(min(recorded_at)) OVER (
           PARTITION BY session_key, driver_number ORDER BY stint_no) AS ended_at,
       count(*) AS updates
FROM (SELECT *, count(*) FILTER (position IS DISTINCT FROM held) OVER ({_CAR_TIME_WINDOW}) AS stint_no
      FROM ({_UPDATES_WITH_PREVIOUS_POSITION}))
GROUP BY session_key, driver_number, stint_no, position"""

TIME_IN_LEAD = f"""
WITH leads AS (
    SELECT *, lead(recorded_at) OVER in_time AS next_at, lag(driver_number) OVER in_time AS ousted
    FROM (SELECT *, max(recorded_at) OVER (PARTITION BY session_key) AS session_end
          FROM ({VALID_UPDATES}))
    WHERE position = 1 WINDOW in_time AS (PARTITION BY session_key ORDER BY recorded_at, seq)
)
SELECT session_key, driver_number,
       sum(epoch_us(coalesce(next_at, session_end)) - epoch_us(recorded_at))::BIGINT AS lead_micros,
       count(*) FILTER (ousted IS DISTINCT FROM driver_number) AS spells,
       bool_or(next_at IS NULL) AS led_last
FROM leads GROUP BY session_key, driver_number"""

OVERTAKES = f"""
WITH steps AS ({_UPDATES_WITH_PREVIOUS_POSITION}), passes AS (
    SELECT up.session_key, up.driver_number AS passer, down.driver_number AS passed
    FROM steps up JOIN steps down
      ON up.session_key = down.session_key AND up.position = down.held AND up.held = down.position
     AND epoch_us(down.recorded_at) - epoch_us(up.recorded_at) BETWEEN -1000000 AND 1000000
    WHERE up.position = up.held - 1 AND up.driver_number <> down.driver_number
)
SELECT session_key, driver_number, count(passed) AS passes_made,
       count(*) - count(passed) AS passes_suffered, count(DISTINCT passed) AS rivals_passed
FROM (SELECT session_key, passer AS driver_number, passed FROM passes
      UNION ALL SELECT session_key, passed, NULL FROM passes)
GROUP BY session_key, driver_number"""

RUNNING_ORDER_SNAPSHOTS = f"""
WITH usable AS ({VALID_UPDATES}), moments AS (
    SELECT session_key, quarter_no,
           opens + to_microseconds((epoch_us(closes) - epoch_us(opens)) * quarter_no // 4)
               AS snapshot_at
    FROM (SELECT session_key, min(recorded_at) AS opens, max(recorded_at) AS closes,
                 unnest([1, 2, 3, 4]) AS quarter_no FROM usable GROUP BY session_key)
)
SELECT session_key, quarter_no, driver_number, snapshot_at,
       last(position ORDER BY recorded_at, seq) AS position
FROM moments JOIN usable USING (session_key) WHERE recorded_at <= snapshot_at GROUP BY ALL"""

LATE_UPDATE_AUDIT = f"""
WITH arrivals AS (
    SELECT *, epoch_us(max(recorded_at) OVER (PARTITION BY session_key ORDER BY seq))
              - epoch_us(recorded_at) AS late_by,
           first(position) OVER (car ORDER BY seq DESC)
           <> first(position) OVER (car ORDER BY recorded_at DESC, seq DESC) AS is_disputed
    FROM ({VALID_UPDATES}) WINDOW car AS (PARTITION BY session_key, driver_number)
)
SELECT session_key, count(*) AS updates, count(*) FILTER (late_by > 0) AS late_updates,
       max(late_by) AS max_late_micros,
       count(DISTINCT driver_number) FILTER (is_disputed) AS disputed_drivers
FROM arrivals GROUP BY session_key"""
