SELECT DISTINCT * FROM {{padded_cells}}
