SELECT count(*) AS duplicate_groups FROM {{duplicate_rows}}
