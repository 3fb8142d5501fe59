-- Episodes of downtime, with cleaning and maintenance taken as one state.
WITH stopped AS (
    SELECT * REPLACE ('down' AS oee_category) FROM fact_oee
    WHERE oee_category IN ('CC (Changeover Cleaning)', 'PM (Maintenance)')
)
SELECT machine, episode_start AS stop_start, episode_end AS stop_end, episode_min AS stop_min, record_count
FROM (WITH fact_oee AS (FROM stopped) FROM {{state_episodes}})
