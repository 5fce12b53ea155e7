"""Jobs that load source tables, apply incremental updates and publish cleaned copies.

The jobs that maintain the four tables share the store ``<output_dir>/tables``. It preserves the
source table and column names, so any other job can use it as a source.
"""

TABLES_STORE = "tables"
