"""Leading bytes of each candidate's stored file, taken from the blob table or the file itself.

The blob table holds a row for nearly every stored file, while the candidates
are a small part of the catalog. So the blob table is first cut down to the
candidates' locations with a semi-join, which Spark can run map-side against a
broadcast of the distinct candidate locations when adaptive execution measures
them small. Only the first 8 bytes of the matching blobs are kept, and their
exact copies collapse in a hash aggregation on the same partitioning as the
semi-join. Candidates without a location cannot match any blob; they bypass the
join so that they do not all meet in the one task that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.schemas import HEADER_BYTES
from catalogmend.session import materialize
from catalogmend.sources.paths import attach_path_headers


def blob_headers(blobs: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """(location, header): the first 8 bytes of each distinct location's content.

    With ``locations`` (a one-column DataFrame of locations), only those are kept.
    Rows equal in location are exact copies, so the distinct leaves one per location.
    """
    heads = blobs.select("location", F.substring("content", 1, HEADER_BYTES).alias("header"))
    if locations is not None:
        heads = heads.join(locations, "location", "left_semi")
    return heads.distinct()


def attach_headers(
    rows: DataFrame, blobs: DataFrame | None, location: str = "location", reuse_rows: bool = True
) -> DataFrame:
    """Add ``header``: first bytes of the blob at exactly the row's location.

    NULL when the location is NULL or has no blob; empty for an empty file. Without ``blobs``
    the files themselves are opened at their locations, each once.
    ``rows`` feed three branches (the blob filter, the join and the rows without a
    location), so by default they are written once to the shared checkpoint folder
    first; pass ``reuse_rows=False`` when they are already a cheap read.
    """
    if reuse_rows:
        rows = materialize(rows)
    if blobs is None:
        return attach_path_headers(rows, location).drop("read_error")
    located = rows.where(F.col(location).isNotNull())
    wanted = located.select(F.col(location).alias("location")).distinct()
    heads = blob_headers(blobs, wanted)
    if reuse_rows:
        # Joined straight from the aggregation, a location that very many rows share could not be split over tasks.
        heads = materialize(heads)
    if location != "location":
        heads = heads.withColumnRenamed("location", location)
    found = located.join(heads, location, "left")
    missing = rows.where(F.col(location).isNull()).withColumn("header", F.lit(None).cast("binary"))
    return found.unionByName(missing)
