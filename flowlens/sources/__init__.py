"""Sources and sinks: Parquet tables, CSV hand-off files, JDBC and SQL views."""

from flowlens.sources.files import (
    decode_binary,
    read_csv,
    read_database,
    read_parquet,
    read_table,
    run_sql,
    table_path,
    write_csv,
)

__all__ = [
    "decode_binary",
    "read_csv",
    "read_database",
    "read_parquet",
    "read_table",
    "run_sql",
    "table_path",
    "write_csv",
]
