WITH stops AS (
    SELECT machine, episode_min,
           date_diff('second', lag(episode_end) OVER (PARTITION BY machine ORDER BY episode_start), episode_start) / 60
               AS gap_min
    FROM {{state_episodes}}
    WHERE oee_category = 'PM (Maintenance)'
),
machines AS (
    SELECT machine, sum(if(running AND duration > 0, duration, 0)) AS run_min
    FROM {{classified_records}}
    WHERE machine IS NOT NULL
    GROUP BY 1
)
SELECT machine, count(episode_min) AS stop_count, avg(episode_min) AS mean_repair_min, avg(gap_min) AS mean_gap_min,
       run_min, run_min / nullif(stop_count, 0) AS run_min_per_stop
FROM machines LEFT JOIN stops USING (machine)
GROUP BY machine, run_min
