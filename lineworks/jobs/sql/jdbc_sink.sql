SELECT 'dim_targetspeeds' AS table_name, unnest(['machine', 'product', 'target_biscuits_per_hour']) AS column_name,
       count(*) AS row_count,
       count(*) - unnest([count(machine), count(product), count(target_biscuits_per_hour)]) AS null_count,
       unnest([count(*) FILTER (machine <> trim(machine, ' ')), count(*) FILTER (product <> trim(product, ' ')), 0])
           AS padded_count
FROM dim_targetspeeds
