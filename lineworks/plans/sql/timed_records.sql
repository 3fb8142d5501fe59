-- The records that have a place on a machine's timeline.
SELECT * FROM {{classified_records}} WHERE machine IS NOT NULL AND startdatetime < enddatetime
