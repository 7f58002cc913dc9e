"""File signatures learned from files whose names already have an extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmend.schemas import HEADER_BYTES

#: Bytes of the shortest signature.
SHORTEST = 3


def learn_signatures(named: DataFrame, min_support: int = 10, min_precision: float = 0.9) -> DataFrame:
    """Prefixes of the leading bytes that mark an extension: ``prefix, extension, support, precision``.

    ``named`` has ``header_hex`` and ``extension`` of each file, '' for none. Support is the number
    of files with the extension that start with the prefix, precision their share of all files that
    do. Of prefixes that qualify for an extension and start alike, only the shortest is returned.
    Files with equal headers are counted together before prefixes are formed, so a common header
    costs no more than a rare one.
    """
    files = named.groupBy("header_hex", "extension").agg(F.count("*").alias("files"))
    prefixes = F.transform(F.sequence(F.lit(SHORTEST), F.lit(HEADER_BYTES)), lambda n: F.substring("header_hex", F.lit(1), 2 * n))
    counts = files.select("extension", "files", F.explode(prefixes).alias("prefix")).groupBy("prefix", "extension").agg(F.sum("files").alias("support"))
    all_files = F.sum("support").over(Window.partitionBy("prefix"))  # one row per extension
    good = (
        counts.withColumn("precision", F.col("support") / all_files)
        .where((F.col("extension") != "") & (F.col("support") >= min_support) & (F.col("precision") >= min_precision))
        .select("prefix", "extension", "support", "precision")
    )
    # The shortest one covers all that start with it: each prefix looks its own beginnings up.
    shorter = F.transform(F.sequence(F.lit(SHORTEST), (F.length("prefix") / 2 - 1).cast("int")), lambda n: F.substring("prefix", F.lit(1), 2 * n))
    begins = good.where(F.length("prefix") > 2 * SHORTEST).select("extension", "prefix", F.explode(shorter).alias("start"))
    known = good.select("extension", F.col("prefix").alias("start"))
    covered = begins.join(known, ["extension", "start"], "left_semi").select("prefix", "extension").distinct()
    return good.join(covered, ["prefix", "extension"], "left_anti")


def signature_list(learned: DataFrame) -> list[tuple[str, str]]:
    """The learned signatures as ``detect_format`` takes them; longer prefixes come first, as they say more."""
    rows = learned.select("prefix", "extension").collect()
    return sorted(((r["prefix"], r["extension"]) for r in rows), key=lambda s: (-len(s[0]), s))
