"""The test tables: their folder, from the ``TEST_DATA_DIR`` environment variable, and a DuckDB view of them."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["tracking", "job", "master_publisher", "fact_history", "event_visitor"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str):
    """A DuckDB connection with the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
