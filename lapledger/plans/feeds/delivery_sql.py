"""DuckDB SQL over the input tables for the expected database contents after an archive export."""

from lapledger.plans.reports.sql import QUALIFYING_ENTRIES, RACE_ENTRIES

ARCHIVE_RECEIPT = f"""
WITH delivered(table_name, season_id, text) AS (
    SELECT 'constructors', season_id, constructor_name FROM archive_constructors
    UNION ALL
    SELECT 'drivers', season_id, concat(driver_name, team_name, country_code) FROM archive_drivers
    UNION ALL
    SELECT 'tracks', season_id, concat(track_name, circuit_key, country_name, location)
    FROM archive_tracks
    UNION ALL
    SELECT 'race_results', season_id,
           concat(meeting_key, circuit_key, date, quali_positions, race_positions)
    FROM archive_results
    UNION ALL SELECT 'list_entries', season_id, 'quali_positions' {QUALIFYING_ENTRIES}
    UNION ALL SELECT 'list_entries', season_id, 'race_positions' {RACE_ENTRIES}
)
SELECT table_name, season_id, count(*) AS stored_rows, sum(length(text))::BIGINT AS text_length
FROM delivered GROUP BY ALL"""
