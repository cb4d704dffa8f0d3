"""Equivalent DuckDB SQL for the archive analyses, run against the input tables."""

from lapledger.plans.feeds.sql import POINTS
from lapledger.plans.reports.sql import (
    DRIVER_ENTRIES,
    NAMED_ENTRIES,
    PAIRED_ENTRIES,
    RACE_ENTRIES,
)

CHAMPIONSHIP_PROGRESSION = f"""
WITH entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY season_id ORDER BY date, race_id) AS round_no
    FROM ({RACE_ENTRIES}) WHERE driver_id IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY season_id, round_no ORDER BY total_points DESC) AS standing
FROM (
    SELECT r.season_id, r.round_no, driver_id, r.race_id,
           sum(if(e.round_no = r.round_no, {POINTS}, 0))::BIGINT AS round_points,
           sum({POINTS})::BIGINT AS total_points
    FROM (SELECT DISTINCT season_id, round_no, race_id FROM entries) r
    JOIN entries e ON e.season_id = r.season_id AND e.round_no <= r.round_no
    GROUP BY r.season_id, r.round_no, driver_id, r.race_id)"""

TITLE_DECIDING_ROUNDS = f"""
WITH leads AS (
    SELECT season_id, round_no, arg_max(driver_id, total_points) AS leader,
           max(total_points) - coalesce(max(total_points, 2)[2], 0) AS margin,
           count(*) OVER (PARTITION BY season_id) AS rounds
    FROM ({CHAMPIONSHIP_PROGRESSION}) GROUP BY season_id, round_no
)
SELECT season_id, rounds, min(round_no) FILTER (is_safe) AS decided_round,
       arg_min(leader, round_no) FILTER (is_safe) AS driver_id,
       arg_min(margin, round_no) FILTER (is_safe) AS lead_points
FROM (SELECT *, margin > 25 * (rounds - round_no) AS is_safe FROM leads) GROUP BY ALL"""

SEASON_RANKINGS = f"""
WITH entries AS ({DRIVER_ENTRIES}), seasons AS (
    SELECT season_id, driver_id, driver_name, sum({POINTS})::BIGINT AS total_points,
           count(*) FILTER (position = 1) AS wins, list(position) AS finishes,
           (SELECT max(position) FROM entries) AS last_place
    FROM entries GROUP BY season_id, driver_id, driver_name
)
SELECT season_id, driver_id, driver_name, total_points, wins,
       rank() OVER (PARTITION BY season_id ORDER BY total_points DESC, tally DESC) AS standing
FROM (SELECT *, [len([f FOR f IN finishes IF f = place])
                 FOR place IN generate_series(1, last_place)] AS tally FROM seasons)"""

RESCORED_STANDINGS = f"""
SELECT *, standing - other_standing AS places_moved FROM (
    SELECT season_id, driver_id, sum({POINTS})::BIGINT AS total_points,
           sum(coalesce([10, 6, 4, 3, 2, 1][position], 0))::BIGINT AS other_points,
           rank() OVER (PARTITION BY season_id ORDER BY total_points DESC) AS standing,
           rank() OVER (PARTITION BY season_id ORDER BY other_points DESC) AS other_standing
    {DRIVER_ENTRIES} GROUP BY season_id, driver_id)"""

POINTS_ROLLUP = f"""
SELECT CASE WHEN constructor_name IS NOT NULL THEN if(driver_name IS NULL, 'team', 'driver')
            WHEN year IS NOT NULL THEN 'year' WHEN driver_name IS NOT NULL THEN 'career'
            ELSE 'all' END AS level,
       year, constructor_name, driver_name, count(*) AS entries,
       count(DISTINCT driver_name) AS drivers, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position <= 3) AS podium_count, sum({POINTS})::BIGINT AS total_points
{NAMED_ENTRIES}
GROUP BY GROUPING SETS (
    (year, constructor_name, driver_name), (year, constructor_name), (year), (driver_name), ())
HAVING count(*) > 0"""

_CAREER_WINDOW = "PARTITION BY driver_name ORDER BY date, season_id, race_id, position"

DRIVER_FORM = f"""
SELECT driver_name, start_no, season_id, race_id, position,
       lag(position) OVER career AS previous_position,
       avg(position) OVER (career ROWS 4 PRECEDING) AS form,
       start_no - max(if(position > 10, start_no, 0)) OVER career AS scoring_streak
FROM (SELECT *, row_number() OVER ({_CAREER_WINDOW}) AS start_no {DRIVER_ENTRIES})
WINDOW career AS ({_CAREER_WINDOW})"""

DRIVER_TEAM_STINTS = f"""
WITH marked AS (
    SELECT *, constructor_name IS DISTINCT FROM lag(constructor_name) OVER ({_CAREER_WINDOW}) AS moves
    {NAMED_ENTRIES}
)
SELECT driver_name, stint_no, constructor_name, count(*) AS races, min(date) AS valid_from,
       max(date) AS last_race,
       lead(min(date)) OVER (PARTITION BY driver_name ORDER BY stint_no) AS valid_to
FROM (SELECT *, count(*) FILTER (moves) OVER ({_CAREER_WINDOW}) AS stint_no FROM marked)
GROUP BY driver_name, stint_no, constructor_name"""

POSITION_TRANSITIONS = f"""
SELECT quali_position, race_position, count(*) AS pairs, pairs / sum(pairs) OVER start AS share,
       sum(pairs) OVER (start ORDER BY race_position) / sum(pairs) OVER start AS share_or_better
FROM ({PAIRED_ENTRIES}) GROUP BY quali_position, race_position
WINDOW start AS (PARTITION BY quali_position)"""

CIRCUIT_PREDICTABILITY = f"""
SELECT circuit_key, count(DISTINCT (season_id, race_id)) AS meetings, count(*) AS pairs,
       avg(abs(quali_position - race_position)) AS mean_change,
       CASE WHEN count(DISTINCT quali_position) > 1 AND count(DISTINCT race_position) > 1
            THEN corr(quali_position, race_position) END AS correlation,
       count(*) FILTER (quali_position = 1) AS poles,
       avg((race_position = 1)::INTEGER) FILTER (quali_position = 1) AS pole_win_rate
FROM ({PAIRED_ENTRIES}) GROUP BY circuit_key"""

HEAD_TO_HEAD = f"""
WITH cars AS ({DRIVER_ENTRIES})
SELECT a.driver_name AS driver1, b.driver_name AS driver2, count(*) AS duels,
       count(*) FILTER (a.position < b.position) AS driver1_ahead,
       count(*) FILTER (a.position > b.position) AS driver2_ahead,
       avg(b.position - a.position) AS mean_margin, min(a.year) AS first_year,
       max(a.year) AS last_year
FROM cars a JOIN cars b USING (season_id, race_id)
WHERE a.driver_name < b.driver_name GROUP BY ALL"""
