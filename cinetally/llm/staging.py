"""Written intermediate tables and samples of rows, shared by the operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_limit(rows: int, total: int) -> int:
    """The 64-bit hashes up to this one are about ``rows`` in ``total`` of all."""
    return rows * 2 ** 64 // max(total, rows) - 2 ** 63 - 1


def sampled(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About so many rows, chosen by a hash of ``column``: the same ones in every run."""
    return df.where(F.xxhash64(column) <= F.lit(hash_limit(rows, df.count())))
