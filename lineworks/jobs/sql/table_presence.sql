SELECT table_name, table_name IN (SELECT table_name FROM information_schema.tables) AS is_present
FROM (VALUES ('fact_oee'), ('dim_machine'), ('dim_product'), ('dim_targetspeeds')) expected (table_name)
