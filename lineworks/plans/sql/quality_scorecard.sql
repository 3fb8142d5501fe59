SELECT *, if(error_count = 0, 'OK', 'ERROR') AS status
FROM (VALUES
    ('Fact_OEE - Null Values', 'Rows with a NULL in any column',
     (SELECT count(*) FROM fact_oee) - (SELECT count(*) FROM fact_oee WHERE COLUMNS(*) IS NOT NULL)),
    ('Fact_OEE - Duplicate Rows', 'Surplus copies of identical rows',
     (SELECT count(*) FROM fact_oee) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_oee))),
    ('Fact_OEE - Invalid Duration', 'Rows with a zero or negative duration',
     (SELECT non_positive_duration FROM {{logic_error_counts}})),
    ('Fact_OEE - Logical Error (Good > Total)', 'Rows with good output above total output',
     (SELECT good_exceeds_total FROM {{logic_error_counts}})),
    ('Database - Trailing/Leading Spaces', 'Names with a leading or trailing space',
     (SELECT count(*) FROM {{padded_cells}})),
    ('Referential Integrity - Machine', 'Rows with an unknown machine',
     (SELECT count(*) FROM fact_oee ANTI JOIN dim_machine ON machine = machine_name)),
    ('Referential Integrity - Product', 'Rows with an unknown product',
     (SELECT count(*) FROM fact_oee ANTI JOIN dim_product ON product = product_name))
) checks(check_name, description, error_count)
