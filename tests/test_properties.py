"""Column expressions against a plain-Python model, on generated names and file contents."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalogmend.functions import DEFAULT_SIGNATURES, detect_format, header_hex
from catalogmend.operators.outcomes import plan_columns

PREFIXES = [b"", b"\xff\xd8\xff\xe0", b"\xff\xd8\xff", b"II*", b"II*\x00", b"MM\x00*", b"\xff\xd8\xff\xe1"]

contents = st.one_of(
    st.none(),
    st.builds(lambda p, tail: p + tail, st.sampled_from(PREFIXES), st.binary(max_size=12)),
)
names = st.text(
    alphabet=st.sampled_from(list("ab.x 'é文") + ["\U0001F600", "\u200b", "\t"]), max_size=8
).map(lambda s: s * 30 if len(s) % 3 == 0 else s)


def model(name, content):
    """(header_hex, extension, outcome, new_filename) as the repair defines them."""
    if content is None:
        return None, None, "unreadable", None
    hexed = content[:8].hex().upper().ljust(16, "0")
    ext = next((e for p, e in DEFAULT_SIGNATURES if hexed.startswith(p)), "")
    new = f"{name}.{ext}"
    if len(new.encode("utf-16-le")) // 2 > 200:
        return hexed, ext, "name_too_long", None
    return hexed, ext, ext or "unknown", new


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, contents), min_size=1, max_size=30))
def test_plan_columns_follow_the_model(spark, rows):
    df = spark.createDataFrame([(i, n, c) for i, (n, c) in enumerate(rows)], "i INT, filename STRING, header BINARY")
    got = {
        r["i"]: (r["header_hex"], r["extension"], r["outcome"], r["new_filename"])
        for r in plan_columns(df).collect()
    }
    assert got == {i: model(n, c) for i, (n, c) in enumerate(rows)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=10), min_size=1, max_size=20))
def test_custom_signatures_first_match_wins(spark, blobs):
    signatures = [("FFD8", "jpg"), ("FFD8FFE1", "exif"), ("00", "zero")]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i INT, content BINARY")
    got = {r["i"]: r["e"] for r in df.select("i", detect_format(header_hex("content"), signatures).alias("e")).collect()}
    for i, b in enumerate(blobs):
        hexed = b[:8].hex().upper().ljust(16, "0")
        assert got[i] == next((e for p, e in signatures if hexed.startswith(p)), "")
