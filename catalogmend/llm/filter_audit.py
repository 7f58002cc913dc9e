"""How quality filters interact: what each removes alone, after others, and in every order.

Five filters are judged on every document, independently of each other. Documents that fail the
same filters and have the same labels behave alike in every order, so they are counted once,
and all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmend.llm.tables import written
from catalogmend.llm.term_matrix import row_totals, term_matrix

#: Filters by the condition on which a document fails: few words, few distinct words, many
#: capitals, signs of code or tables, and a text that a document with a smaller id has too.
FILTERS = "ABCDE"


def filter_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, fails, documents``: how many documents of each kind fail which filters.

    Bit n of ``fails`` belongs to the n-th filter. A NULL text is empty and a NULL ``lang`` the
    part ''. A document without an id is no copy and has none. Repeated rows count each, and are
    no copies of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keep = (
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        (100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 3 * F.char_length(text).cast("long")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("signs"),
    )
    rows, shards, _words = term_matrix(documents, keep=keep)
    conditions = (F.col("words") < 200, 100 * F.col("distinct_words") < 50 * F.col("words"), F.col("capitals"), F.col("signs"))
    fails = sum(F.when(condition, 1 << n).otherwise(0) for n, condition in enumerate(conditions))
    # Repeated rows collapse here, so that no document id is frequent in the joins that follow.
    judged = rows.join(row_totals(shards), "row").groupBy("doc_id", "part", "text_key", fails.alias("fails")).agg(F.count("*").alias("documents"))
    judged = written(judged, "judged-documents")
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    is_copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["text_key", "doc_id"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(is_copy, 1 << 4).otherwise(0)).alias("fails"), "documents"
    )


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, per part of the corpus (``lang``).

    ``part, filter_order, step`` name the step; its filter is that letter of the order. Counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it, but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed, and labelled quality 1 or toxic 1). ``shapley`` is what the filter removes, added up
    over all orders. A document whose id has several labels counts as good or toxic if one says
    so. Without documents there are no rows.
    """
    by_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    kinds = filter_failures(documents).join(by_id, "doc_id", "left").groupBy("part", "fails", *flags).agg(F.sum("documents").alias("documents"))
    # A step depends on its filter and on the set of filters before it, not on their order.
    steps = (
        kinds.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
        .withColumn("filter", F.explode(F.array(*(F.lit(1 << n) for n in range(len(FILTERS))))))
        .where(F.col("before").bitwiseAND(F.col("filter")) == 0)
    )
    failed = F.col("fails").bitwiseAND(F.col("filter")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    counted = {
        "kept": ~failed & ~gone,
        "removed": failed & ~gone,
        "redundant": failed & gone,
        "unique_fails": F.col("fails") == F.col("filter"),
        "good_lost": failed & ~gone & F.col("good"),
        "toxic_lost": failed & ~gone & F.col("toxic"),
    }
    sums = steps.groupBy("part", "before", "filter").agg(
        *(F.sum(F.when(condition, F.col("documents")).otherwise(0)).alias(name) for name, condition in counted.items())
    )
    orders = [
        ("".join(order), n + 1, sum(1 << FILTERS.index(f) for f in order[:n]), 1 << FILTERS.index(order[n]))
        for order in permutations(FILTERS)
        for n in range(len(FILTERS))
    ]
    orders = documents.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    one_filter = Window.partitionBy("part", "filter")  # as many rows as there are orders
    return sums.join(orders, ["before", "filter"]).select(
        "part", "filter_order", "step", *counted, F.sum("removed").over(one_filter).alias("shapley")
    )
