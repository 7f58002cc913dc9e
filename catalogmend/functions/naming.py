"""New names, their length in UTF-16 units, and the outcome of each candidate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogmend.schemas import MAX_NAME_LENGTH, NAME_TOO_LONG, UNKNOWN, UNREADABLE

ON_UNKNOWN_MODES = ("dot", "keep")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proposed_name(filename: Column | str, extension: Column | str) -> Column:
    """filename + '.' + extension, NULL when either is NULL (no trimming or normalization)."""
    return F.concat(_col(filename), F.lit("."), _col(extension))


def append_extension(filename: Column | str, extension: Column | str, on_unknown: str = "dot") -> Column:
    """New name of a candidate.

    With on_unknown='dot' an unknown format ('' extension) still gains a trailing dot,
    which is what keeps a repaired file from being picked again. With 'keep' such a
    file keeps its name. A NULL extension (unreadable file) gives NULL.
    """
    if on_unknown not in ON_UNKNOWN_MODES:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN_MODES}, got {on_unknown!r}")
    name = proposed_name(filename, extension)
    if on_unknown == "keep":
        return F.when(_col(extension) == "", _col(filename)).otherwise(name)
    return name


def utf16_units(text: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16LE")) / 2).cast("int")


def outcome(filename: Column | str, extension: Column | str, max_name_length: int = MAX_NAME_LENGTH) -> Column:
    """First that applies of unreadable, name_too_long, unknown, else the extension."""
    ext = _col(extension)
    return (
        F.when(ext.isNull(), F.lit(UNREADABLE))
        .when(utf16_units(proposed_name(filename, ext)) > max_name_length, F.lit(NAME_TOO_LONG))
        .when(ext == "", F.lit(UNKNOWN))
        .otherwise(ext)
    )
