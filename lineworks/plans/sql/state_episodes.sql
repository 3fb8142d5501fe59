WITH flagged AS (
    SELECT *, (startdatetime > max(enddatetime) OVER (
                  PARTITION BY machine, oee_category ORDER BY startdatetime
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS TRUE AS after_gap
    FROM {{timed_records}}
),
numbered AS (
    SELECT *, sum(after_gap::INTEGER) OVER (PARTITION BY machine, oee_category ORDER BY startdatetime) AS episode
    FROM flagged
)
SELECT machine, oee_category, min(startdatetime) AS episode_start, max(enddatetime) AS episode_end,
       date_diff('second', episode_start, episode_end) / 60 AS episode_min, count(*) AS record_count,
       coalesce(sum(totalbiscuitsmade), 0)::BIGINT AS total_output
FROM numbered
GROUP BY machine, oee_category, episode
