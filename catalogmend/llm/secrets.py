"""Secret scans with a ledger, so that no text is scanned twice by the same rule.

Texts are addressed by their content. The ledger says which text was scanned by which
version of which rule, and what was found. A run scans only the pairs that the ledger
lacks, adds them to it, and joins the findings back to every document with that text.
All of it is Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.arrays import bound, running_totals
from catalogmend.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose group ``part`` is shorter than ``min_length`` are dropped.

    Raise ``version`` whenever the other fields change; texts are then scanned again.
    """

    kind: str
    pattern: str
    min_length: int
    part: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        part=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    # A run of hex digits is greedy, so a long one matches the same with the length in the pattern.
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", min_length=1),
)

SPANS = "array<struct<start: bigint, end: bigint>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, end exclusive.

    Spark has no function that gives the places of matches. The text between the matches
    comes from splitting at the same pattern, so the lengths add up to the places.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.part)) if rule.part else matches
    found = F.zip_with(
        F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(F.char_length(b).alias("gap"), F.char_length(m).alias("length"))),
        parts,
        lambda f, p: F.struct(f["gap"].alias("gap"), f["length"].alias("length"), F.char_length(p).alias("part")),
    )

    def placed(matches: Column) -> Column:
        ends = running_totals(F.transform(matches, lambda m: (m["gap"] + m["length"]).cast("long")))
        spans = F.zip_with(matches, ends, lambda m, end: F.when(m["part"] >= rule.min_length, F.struct((end - m["length"]).alias("start"), end.alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    return F.when(text.rlike(rule.pattern), bound(found, placed)).otherwise(F.expr(f"CAST(array() AS {SPANS})"))


def scan(contents: DataFrame, rules=RULES, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows ``content_id, rule, spans`` for the pairs that ``ledger`` lacks.

    ``contents`` has one row per text: ``content_id, text``.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        due = contents.withColumn("due", names)
    else:
        seen = ledger.groupBy("content_id").agg(F.collect_set("rule").alias("seen"))
        due = contents.join(seen, "content_id", "left").withColumn("due", F.when(F.col("seen").isNull(), names).otherwise(F.array_except(names, "seen")))
    found = F.array(
        *(
            F.when(F.array_contains("due", r.name), F.struct(F.lit(r.name).alias("rule"), find_spans(F.col("text"), r).alias("spans")))
            for r in rules
        )
    )
    return due.where(F.size("due") > 0).select("content_id", F.inline(F.filter(found, lambda f: f.isNotNull())))


def _tagged(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def _content_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def scan_contents(documents: DataFrame, text_col="text", rules=RULES, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(hits, ledger)`` for the texts of ``documents``; a NULL text is empty.

    ``hits`` has a row for each text with secrets: ``content_id, secrets``, an array of ``start,
    order, end, kind`` sorted by start, then by the order of ``rules``. ``ledger`` is the given
    one with this run's scans added; keep it for the next run.
    """
    texts = documents.select(_content_id(F.col(text_col)).alias("content_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    new = written(scan(texts.groupBy("content_id").agg(F.any_value("text").alias("text")), rules, ledger), "secret-ledger")
    ledger = new if ledger is None else ledger.unionByName(new)
    each = [F.when(F.col("rule") == r.name, _tagged(F.col("spans"), n, r.kind)) for n, r in enumerate(rules)]
    found = ledger.where(F.size("spans") > 0).withColumn("secrets", F.coalesce(*each)).where("secrets IS NOT NULL")
    merged = found.groupBy("content_id").agg(F.array_sort(F.flatten(F.collect_list("secrets"))).alias("secrets"))
    return written(merged, "secret-hits"), ledger


def find_secrets(
    documents: DataFrame, id_col="doc_id", text_col="text", rules=RULES, ledger: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(findings, ledger)``: the secrets of every row, as ``doc_id, content_id, secrets``.

    Rows without secrets have an empty array. See ``scan_contents`` for the ledger.
    """
    hits, ledger = scan_contents(documents, text_col, rules, ledger)
    rows = documents.select(F.col(id_col).alias("doc_id"), _content_id(F.col(text_col)).alias("content_id"))
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: BIGINT, order: INT, end: BIGINT, kind: STRING>>)")
    return rows.join(hits, "content_id", "left").select("doc_id", "content_id", F.coalesce("secrets", none).alias("secrets")), ledger


def redact(documents: DataFrame, text_col="text", rules=RULES, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(documents, ledger)`` with every secret in ``text_col`` masked; all rows and columns stay."""
    hits, ledger = scan_contents(documents, text_col, rules, ledger)
    hits = hits.toDF("_content_id", "_secrets")
    joined = documents.join(hits, _content_id(documents[text_col]) == hits["_content_id"], "left")
    clean = F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(mask_secrets(F.col(text_col), F.col("_secrets")))
    return joined.withColumn(text_col, clean).drop("_content_id", "_secrets"), ledger


def mask_secrets(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans get one mark."""

    def cut(state: Column, secret: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(secret["start"] - state["at"], F.lit(0)).cast("int"))
        kept = F.when(secret["start"] >= state["at"], F.concat(state["kept"], gap, F.lit(mark))).otherwise(state["kept"])
        return F.struct(F.greatest(state["at"], secret["end"]).alias("at"), kept.alias("kept"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("kept"))
    return F.aggregate(secrets, begin, cut, lambda s: F.concat(s["kept"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))
