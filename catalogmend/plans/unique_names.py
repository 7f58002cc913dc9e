"""New names that no other file of the document has.

Planned names can be equal, and a number put behind one can make a name that exists already. Each
file gets the smallest free number, found by ranks instead of trying: a rank counts the files and
the taken numbers that come first. Ranks are worked out over key ranges, so no group of equal
names, however large, lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import utf16_units
from catalogmend.operators.candidates import dedupe_by_key
from catalogmend.operators.ranking import rank_within
from catalogmend.schemas import CATALOG_KEY, DOCUMENT_KEY, MAX_NAME_LENGTH
from catalogmend.session import materialize

_GROUP = [*DOCUMENT_KEY, "name"]

#: Digits of a number at least; a number of more than nine digits is out of reach for any group.
_NUMBERED = r"(?s)^(.*)_(\d{4,9})(\.[^.]*)$"


def _numbered(name: Column, number: Column) -> Column:
    """``name`` with a number of at least four digits before its dot."""
    digits = F.lpad(number.cast("string"), 4, "0")
    digits = F.when(number < 10_000, digits).otherwise(number.cast("string"))
    return F.concat(F.substring_index(name, ".", 1), F.lit("_"), digits, F.lit("."), F.substring_index(name, ".", -1))


def _taken_numbers(reserved: DataFrame) -> DataFrame:
    """``workspace_id, document_id, name, number`` of reserved names that look like a numbered ``name``."""
    part = [F.regexp_extract("reserved", _NUMBERED, n) for n in (1, 2, 3)]
    number = part[1].cast("long")
    found = reserved.where(F.col("reserved").rlike(_NUMBERED)).select(*DOCUMENT_KEY, "reserved", F.concat(part[0], part[2]).alias("name"), number.alias("number"))
    return found.where((F.col("number") >= 2) & (_numbered(F.col("name"), F.col("number")) == F.col("reserved"))).drop("reserved").distinct()


def unique_names(files: DataFrame, plan: DataFrame, max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """``plan`` with ``document_id`` and new names that differ within each document.

    Of equal planned names the file with the lowest id keeps its own, unless a file that is not
    renamed has it. The others get the smallest numbers from 2 up, by ascending file id, that
    make no name kept or planned in the document. A name that gets too long is dropped with
    outcome ``name_too_long``, and its number stays used. ``plan`` has one row per file.
    """
    owners = dedupe_by_key(files.select(*CATALOG_KEY, "document_id", "filename"))
    planned = materialize(plan.join(owners.select(*CATALOG_KEY, "document_id"), CATALOG_KEY))
    renamed = planned.where(F.col("new_filename").isNotNull())
    kept = owners.join(renamed, CATALOG_KEY, "left_anti").where(F.col("filename").isNotNull()).select(*DOCUMENT_KEY, F.col("filename").alias("reserved")).distinct()
    kept = materialize(kept)
    wanted = renamed.select(*DOCUMENT_KEY, F.col("new_filename").alias("name"), "file_id")
    held = kept.select(*DOCUMENT_KEY, F.col("reserved").alias("name"), F.lit(1).alias("held"))
    ranked = rank_within(wanted, _GROUP, "file_id", "place").join(held, _GROUP, "left")
    # How many files of the group need a number before this one does.
    extra = ranked.withColumn("before", F.col("place") - 2 + F.coalesce("held", F.lit(0))).where("before >= 0").select(*_GROUP, "file_id", "before")
    reserved = kept.unionAll(renamed.select(*DOCUMENT_KEY, F.col("new_filename").alias("reserved"))).distinct()
    taken = _taken_numbers(reserved).join(extra.select(*_GROUP).distinct(), _GROUP, "left_semi")
    # A taken number comes after as many free ones as lie below it.
    taken = rank_within(taken, _GROUP, "number", "place").select(*_GROUP, F.lit(None).cast("long").alias("file_id"), (F.col("number") - 1 - F.col("place")).alias("before"))
    order = F.struct("before", F.col("file_id").isNotNull().alias("is_file"), "file_id", "tie")
    merged = taken.withColumn("tie", F.monotonically_increasing_id()).unionAll(extra.withColumn("tie", F.lit(0).cast("long"))).withColumn("order", order)
    numbers = rank_within(merged, _GROUP, "order", "place").where(F.col("file_id").isNotNull())
    numbers = numbers.select("workspace_id", "file_id", _numbered(F.col("name"), F.col("place") + 1).alias("_numbered"))
    too_long = utf16_units(F.col("_numbered")) > max_name_length
    return (
        planned.join(numbers, CATALOG_KEY, "left")
        .withColumn("outcome", F.when(too_long, "name_too_long").otherwise(F.col("outcome")))
        .withColumn("new_filename", F.when(~F.coalesce(too_long, F.lit(False)), F.coalesce("_numbered", "new_filename")))
        .select("workspace_id", "job_id", "file_id", "document_id", *plan.columns[3:])
    )
