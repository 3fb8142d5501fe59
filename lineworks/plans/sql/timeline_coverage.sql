WITH records AS {{timed_records}},
edges AS (SELECT machine, unnest([startdatetime, enddatetime]) AS moment, unnest([1, -1]) AS change FROM records),
steps AS (
    SELECT machine, sum(sum(change)) OVER in_order AS depth,
           date_diff('second', moment, lead(moment) OVER in_order) / 60 AS minutes
    FROM edges
    GROUP BY machine, moment
    WINDOW in_order AS (PARTITION BY machine ORDER BY moment)
)
SELECT *
FROM (
    SELECT machine, count(*) AS record_count, sum(date_diff('second', startdatetime, enddatetime)) / 60 AS logged_min
    FROM records
    GROUP BY 1
) JOIN (
    SELECT machine, sum(if(depth >= 1, minutes, 0)) AS covered_min, sum(if(depth >= 2, minutes, 0)) AS overlap_min,
           count(minutes) FILTER (depth = 0) AS gap_count, sum(if(depth = 0, minutes, 0)) AS gap_min,
           max(if(depth = 0, minutes, 0)) AS longest_gap_min
    FROM steps
    GROUP BY 1
) USING (machine)
