"""Jobs over a folder of staged tables: each takes (spark, tables_dir) and returns a DataFrame."""
