"""Equivalent DuckDB SQL for the graph and rating queries, run against the input tables."""

from lapledger.plans.reports.sql import DRIVER_ENTRIES, TEAMMATE_DUELS

_TEAMMATES = """
SELECT DISTINCT a.driver_name, b.driver_name AS mate
FROM archive_drivers a JOIN archive_drivers b USING (season_id, team_name)
WHERE team_name <> '' AND a.driver_name <> b.driver_name"""

TEAMMATE_GROUPS = f"""
WITH RECURSIVE links AS ({_TEAMMATES}), reach(origin, driver_name) AS (
    SELECT driver_name, driver_name FROM archive_drivers
    UNION
    SELECT origin, mate FROM reach JOIN links USING (driver_name) WHERE origin < mate
)
SELECT driver_name, min(origin) AS group_name,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE links.driver_name = reach.driver_name) AS teammates
FROM reach GROUP BY driver_name"""

WINNER_DISTANCES = f"""
WITH RECURSIVE links AS ({_TEAMMATES}),
reached(driver_name, distance, nearest_winner) USING KEY (driver_name) AS (
    SELECT DISTINCT driver_name, 0, driver_name {DRIVER_ENTRIES} WHERE position = 1
    UNION ALL
    SELECT mate, min(distance) + 1, min(nearest_winner) FROM reached JOIN links USING (driver_name)
    WHERE mate NOT IN (SELECT driver_name FROM recurring.reached) GROUP BY mate
)
FROM (SELECT DISTINCT driver_name FROM archive_drivers) LEFT JOIN reached USING (driver_name)"""

ELO_RATINGS = f"""
WITH RECURSIVE cars AS MATERIALIZED (
    SELECT season_id, race_id, position, driver_name, year,
           dense_rank() OVER (ORDER BY year) AS turn
    {DRIVER_ENTRIES}
), ratings(turn, driver_name, races, rating) AS (
    SELECT DISTINCT 1::BIGINT, driver_name, 0::BIGINT, 1500::DOUBLE FROM cars
    UNION ALL (
        WITH rated AS (FROM cars JOIN ratings USING (turn, driver_name)), results AS (
            SELECT a.driver_name, avg((a.position < b.position)::INTEGER
                                      - 1 / (1 + pow(10, (b.rating - a.rating) / 400))) AS surplus
            FROM rated a JOIN rated b USING (season_id, race_id)
            WHERE a.driver_name <> b.driver_name
            GROUP BY season_id, race_id, a.position, a.driver_name
        )
        SELECT turn + 1, driver_name, count(surplus), rating + 16 * coalesce(sum(surplus), 0)
        FROM ratings LEFT JOIN results USING (driver_name)
        WHERE turn <= (SELECT max(turn) FROM cars) GROUP BY turn, driver_name, rating)
)
SELECT driver_name, year, races, rating
FROM ratings JOIN (SELECT DISTINCT turn + 1 AS turn, year FROM cars) USING (turn) WHERE races > 0"""

QUALIFYING_STRENGTHS = f"""
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT unnest([driver1, driver2]) AS driver_name, unnest([driver2, driver1]) AS opponent,
           unnest([driver1_ahead, driver2_ahead]) AS won, driver1_ahead + driver2_ahead AS met
    FROM ({TEAMMATE_DUELS}) WHERE driver1 <> driver2
), fitted(step, driver_name, strength) AS (
    SELECT DISTINCT 0, driver_name, 1::DOUBLE FROM sides
    UNION ALL
    SELECT own.step + 1, own.driver_name,
           (sum(won) + 1) / (2 / (own.strength + 1) + sum(met / (own.strength + other.strength)))
    FROM sides JOIN fitted own USING (driver_name) JOIN fitted other ON other.driver_name = opponent
    WHERE own.step < 20 GROUP BY own.step, own.driver_name, own.strength
)
SELECT driver_name, sum(met)::BIGINT AS duels, sum(won)::BIGINT AS wins, strength
FROM sides JOIN fitted USING (driver_name) WHERE step = 20 GROUP BY driver_name, strength"""

DRIVER_PRESTIGE = f"""
WITH RECURSIVE cars AS MATERIALIZED ({DRIVER_ENTRIES}),
field AS (SELECT count(DISTINCT driver_name) AS size FROM cars),
shares AS MATERIALIZED (
    SELECT a.driver_name AS loser, b.driver_name AS winner,
           count(*) / sum(count(*)) OVER (PARTITION BY a.driver_name) AS share
    FROM cars a JOIN cars b USING (season_id, race_id)
    WHERE b.position < a.position AND a.driver_name <> b.driver_name
    GROUP BY a.driver_name, b.driver_name
), scores(step, driver_name, score) AS (
    SELECT DISTINCT 0, driver_name, 1 / (FROM field) FROM cars
    UNION ALL
    SELECT step + 1, driver_name, 0.15 / (FROM field) + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores
        WHERE driver_name NOT IN (SELECT loser FROM shares)) / (FROM field))
    FROM scores LEFT JOIN (
        SELECT winner, sum(score * share) AS received
        FROM shares JOIN scores ON driver_name = loser GROUP BY winner) ON winner = driver_name
    WHERE step < 20
)
SELECT driver_name, score FROM scores WHERE step = 20"""
