"""Run a query and its DuckDB reference SQL over the same stored tables and compare.

The Spark result is written to a scratch parquet folder and both results are compared
inside DuckDB as multisets (``EXCEPT ALL`` both ways), doubles rounded to 9 digits.
"""

from __future__ import annotations

import tempfile

import duckdb

TABLES = ("view_log", "like_log", "api_requests")


def duckdb_over(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _projection(con, relation: str, cols: list[str]) -> str:
    types = {row[0]: row[1] for row in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()}
    out = []
    for c in cols:
        kind = types.get(c, "")
        q = f'"{c}"'
        if kind in ("DOUBLE", "FLOAT"):
            out.append(f"round({q}, 9) AS {q}")
        elif kind.startswith("TIMESTAMP"):
            out.append(f"epoch_us({q}) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    folder = tempfile.mkdtemp(prefix="cinetally-test-")
    spark_df.write.mode("overwrite").option("outputTimestampType", "TIMESTAMP_MICROS") \
        .parquet(f"{folder}/out")
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM '{folder}/out/*.parquet'")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS SELECT * FROM ({sql})")
    g = _projection(con, "got", cols)
    w = _projection(con, "want", cols)
    extra = con.execute(f"SELECT {g} FROM got EXCEPT ALL SELECT {w} FROM want").fetchall()
    missing = con.execute(f"SELECT {w} FROM want EXCEPT ALL SELECT {g} FROM got").fetchall()
    if not extra and not missing:
        return True, ""
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    return False, (f"spark {n_got} rows, sql {n_want} rows; only in spark {extra[:3]}; "
                   f"only in sql {missing[:3]}")
