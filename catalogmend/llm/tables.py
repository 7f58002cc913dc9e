"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.session import RunArea


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The result is computed once however often it is used, and a lost executor reads the
    written rows instead of computing them again. Parquet keeps it smaller than a checkpoint.
    """
    path = RunArea.fresh(df.sparkSession, label).path("table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample(rows: DataFrame, max_rows: int, by: str) -> DataFrame:
    """About ``max_rows`` rows, as many for each value of ``by``; never more than twice that number.

    A hash of the whole row decides, so the choice is the same in every run. It is made where
    the rows lie: nothing but the counts per value of ``by`` reaches the driver. Values of ``by``
    are a small set, such as labels. All rows stay if there are fewer.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()}
    if not counts:
        return rows.limit(0)
    places = 1 << 30
    limits = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, max_rows * places // (len(counts) * n))))
    draw = F.pmod(F.xxhash64(*rows.columns), F.lit(places))
    return rows.where(draw < F.element_at(limits, F.col(by))).limit(2 * max_rows)
