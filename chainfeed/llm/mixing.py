"""Mixing sources to target weights.

Each source gets a share of the corpus by weight.  A share above the source's
own size is met by complete epochs (every document once more) first; what is
left is a weighted sample without replacement by the method of Efraimidis and
Spirakis: documents are sorted by an exponential key divided by their quality
weight, and taken from the start until the budget of words is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainfeed.llm.digests import text_digest
from chainfeed.llm.ordering import running_totals
from chainfeed.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# A word of letters, perhaps with a sentence mark: what running text is made of.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"


def word_count(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plain_share(text: Column | str, size: Column | str) -> Column:
    """Quality weight of a text: its share of plain words, at least 0.05."""
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    size = F.col(size) if isinstance(size, str) else size
    return F.greatest(plain / F.greatest(size, F.lit(1)), F.lit(0.05))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and text digest of every document with its size in words and its quality weight."""
    sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"))
    return sized.select("doc_id", "source", text_digest("text").alias("digest"), "size",
                        plain_share("text", "size").alias("quality"))


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: its share by weight of all sizes.

    No target exceeds ``most`` times its source's size; the excess is shared
    out again by weight until none does.
    """
    cap = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        # `level` is the target per unit of weight for the sources below their cap.
        above = cap <= level * F.col("weight")
        now = sources.agg(
            F.count_if(above).alias("full"), F.sum("source_size").alias("total"),
            F.sum(F.when(above, cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("weights")).first()
        if now["full"] == full or not now["weights"]:
            break
        full, level = now["full"], (now["total"] - now["used"]) / now["weights"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source, size (words) and quality (weight above 0), and
    may have digest, which tells documents apart that share a doc_id or lack one.
    Sources in code point order, null last, weigh ``weights``, repeating.
    Returns these columns, without any others, with source_size, target (of the source) and copies.
    The same rows and ``seed`` give the same mix.  Only whole documents are
    taken; a second pass fills what the first leaves of a budget with smaller
    documents.  Then each source takes one more document, of any size, if that
    brings it nearer to its target.  Empty documents are part of complete epochs only.
    """
    by_source = F.asc_nulls_last("source")
    columns = [c for c in ("doc_id", "source", "digest", "size", "quality") if c in docs.columns]
    docs = cut_lineage(docs.select(columns))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = running_totals(sizes, [by_source], F.lit(1), "place")
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    weighed = placed.withColumn("weight", F.get(pattern, (F.col("place") % len(weights)).cast("int")))
    targets = source_targets(cut_lineage(weighed), most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(targets.select(
        F.col("source").alias("of"), "source_size", "target", epochs.cast("int").alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("budget")))
    if "digest" not in docs.columns:
        docs = docs.withColumn("digest", F.lit(None).cast("binary"))
    # Uniform in (0, 1), from the document's id, or its text when it has none.
    drawn = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("digest")))
    uniform = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)
    keyed = docs.withColumn("key", -F.log(uniform) / F.col("quality"))
    joined = keyed.join(targets, keyed["source"].eqNullSafe(targets["of"])).drop("of")
    left = cut_lineage(joined.withColumn("picked", F.lit(0)).withColumn("row", F.monotonically_increasing_id()))
    left = _round_up(_fill(_fill(left, by_source, 1.0), by_source, 0.5))
    return left.select(*columns, "source_size", "target",
                       (F.col("epochs") + F.col("picked")).alias("copies"))


def _fill(docs: DataFrame, by_source: Column, inside: float) -> DataFrame:
    """Pick documents in key order while the source's budget lasts.

    The last document has to lie within the budget for at least its share ``inside``.
    """
    open_ = (F.col("picked") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("budget"))
    docs = docs.withColumn("offered", F.when(open_, F.col("size")).otherwise(0))
    order = [by_source, F.col("key"), F.col("doc_id"), F.col("size"), F.col("digest")]
    summed = cut_lineage(running_totals(docs, order, "offered", "sum_before"))
    starts = summed.groupBy("source").agg(F.min("sum_before").alias("start"))
    starts = cut_lineage(starts.withColumnRenamed("source", "of"))
    placed = summed.join(starts, summed["source"].eqNullSafe(starts["of"])).drop("of")
    reached = F.col("sum_before") - F.col("start") + inside * F.col("offered")
    fits = (F.col("offered") > 0) & (reached <= F.col("budget"))
    picked = placed.withColumn("new", F.when(fits, 1).otherwise(0))
    picked = cut_lineage(picked)
    used = cut_lineage(picked.groupBy("source").agg(
        F.sum(F.col("new") * F.col("size")).alias("used")).withColumnRenamed("source", "of"))
    rest = picked.join(used, picked["source"].eqNullSafe(used["of"])).drop("of")
    return rest.withColumn("picked", F.col("picked") + F.col("new")).withColumn(
        "budget", F.col("budget") - F.col("used")).drop("offered", "sum_before", "start", "new", "used")


def _round_up(docs: DataFrame) -> DataFrame:
    """Pick each source's first document in key order that leaves it nearer to its target than before."""
    nearer = (F.col("picked") == 0) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("budget"))
    order = F.struct("key", "doc_id", "size", "digest", "row")
    last = docs.filter(nearer).groupBy("source").agg(F.min(order).getField("row").alias("last")).select("last")
    joined = docs.join(last, docs["row"] == last["last"], "left")
    return joined.withColumn("picked", F.col("picked") + F.col("last").isNotNull().cast("int"))


def mixed_documents(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as ``mix_sources`` takes them, same columns."""
    # Fields of a struct are compared with null equal to null.
    taken = mix_sources(sized_documents(docs), weights, most, seed).filter("copies > 0").groupBy(
        F.struct("doc_id", "source", "digest").alias("__key")).agg(F.collect_list("copies").alias("__copies"))
    key = F.struct("doc_id", "source", text_digest("text").alias("digest"))
    joined = docs.withColumn("__key", key).join(taken, "__key")
    # Rows that repeat id, source and text are taken as often as the mix took any of them.
    place = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    counted = joined.withColumn("__times", F.get("__copies", place - 1)).filter("__times > 0")
    return counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)
