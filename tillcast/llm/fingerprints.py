"""Fingerprints of documents that add up over their paragraphs.

A text is taken as a multiset of paragraphs: its lines, and the sentences of a
line, each with the white space behind it. Every paragraph is hashed to a wide
vector of 0 and 1, and a text's fingerprint is the sum of its paragraphs'
vectors, each component modulo a power of two. So

* equal multisets have equal fingerprints, whatever the paragraphs' order;
* a paragraph is added or removed by adding or subtracting its vector;
* the difference of two fingerprints is that of the paragraphs they don't
  share, whose number its length estimates: texts can be compared by their
  fingerprints alone.

Cases: a null text counts as empty; an empty text has the zero fingerprint,
which is like another zero one (1.0) and unlike all others (0.0). A document
without an id comes before the others. Rows with equal ids are ordered by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import read_documents, settled
from tillcast.operators.sizing import broadcast_if_small

PARAGRAPH_END = r"(?<=\n)|(?<=[.!?] )"
HASHES = 2
STEPS = 32
PAIR = 0x0000000100000001
LOW = 0x7FFFFFFF
MODULUS = 1 << 16
BLOCK = 8192


def paragraph_hashes(text: Column) -> Column:
    """An array of one hash tuple for each paragraph of the text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(*[F.xxhash64(F.lit(k), p).alias(f"h{k}") for k in range(HASHES)]))


def fingerprint(hashes: Column) -> Column:
    """The number of paragraphs, then the sum of their vectors, two components to a long (lower and upper half)."""
    def total(k: int, step: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, h: acc + F.shiftrightunsigned(
            h[f"h{k}"], step).bitwiseAND(F.lit(PAIR)))

    return F.array(F.size(hashes).cast("long"), *[total(k, step) for k in range(HASHES) for step in range(STEPS)])


def added(one: Column, other: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(one, other, lambda a, b: a + b)


def removed(whole: Column, part: Column) -> Column:
    """Fingerprint of what is left when the paragraphs of ``part`` are taken out of ``whole``."""
    return F.zip_with(whole, part, lambda a, b: a - b)


def as_text(print_: Column) -> Column:
    """The components modulo 2^16 in hexadecimal."""
    short = lambda v: (F.shiftright(v, 32) % MODULUS) * MODULUS + v.bitwiseAND(F.lit(LOW)) % MODULUS
    return F.array_join(F.transform(print_, lambda v: F.lpad(F.hex(short(v)), 8, "0")), "")


def _product(a: Column, b: Column) -> Column:
    """Inner product of two fingerprints whose components count +1 for a set bit and -1 for a clear one."""
    high = lambda v, n: 2 * F.shiftright(v, 32) - n
    low = lambda v, n: 2 * v.bitwiseAND(F.lit(LOW)) - n
    n, m = F.element_at(a, 1), F.element_at(b, 1)
    vectors = F.zip_with(F.slice(a, 2, HASHES * STEPS), F.slice(b, 2, HASHES * STEPS),
                         lambda x, y: high(x, n) * high(y, m) + low(x, n) * low(y, m))
    return F.aggregate(vectors, F.lit(0).cast("long"), lambda acc, v: acc + v)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1: the cosine of the two vectors, 1 for equal ones."""
    size = F.sqrt(_product(a, a).cast("double") * _product(b, b))
    return (F.when(a == b, 1.0).when(size > 0, F.least(F.greatest(_product(a, b) / size, F.lit(0.0)), F.lit(1.0)))
            .otherwise(0.0))


def _previous(blocks: DataFrame) -> DataFrame:
    """Each block number with the next smaller one of the table; the largest for the smallest.

    A table of more than ``BLOCK`` numbers is cut into ranges, and the first of
    each range takes the last of the range before it, found in the same way.
    """
    if blocks.limit(BLOCK + 1).count() <= BLOCK:
        every = Window.partitionBy(F.lit(0))
        return blocks.select("block", F.coalesce(F.lag("block").over(every.orderBy("block")),
                                                 F.max("block").over(every)).alias("previous"))
    cut = blocks.withColumn("range", F.floor(F.col("block") / BLOCK))
    ranges = settled(cut.groupBy("range").agg(F.max("block").alias("last")))
    lasts = (_previous(ranges.select(F.col("range").alias("block"))).withColumnRenamed("block", "range")
             .join(ranges.select(F.col("range").alias("previous"), "last"), "previous").select("range", "last"))
    inside = F.lag("block").over(Window.partitionBy("range").orderBy("block"))
    return cut.withColumn("inside", inside).join(lasts, "range").select(
        "block", F.coalesce("inside", "last").alias("previous"))


def with_next(docs: DataFrame, id_: str, text: str, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the row with the next larger id; the first row's for the last.

    Ids are cut into ranges of fixed width, so a group never holds more than
    that many different ids. A range's first row is also sent to the range
    before it, where it comes last.
    """
    block = F.coalesce(F.floor(F.col(id_) / BLOCK), F.lit(-1 << 40))
    heads = settled(docs.select(block.alias("block"), id_).groupBy("block").agg(F.min(id_).alias("head")))
    heads = (_previous(heads.select("block")).join(heads, "block")
             .select(F.col("block").alias("own"), "head", "previous"))
    late = lambda number: F.lit(number).alias("late")
    own = F.struct(F.col("own").alias("block"), late(0))
    sent = F.when(F.col(id_).eqNullSafe(F.col("head")), F.array(own, F.struct(F.col("previous").alias("block"), late(1))))
    dealt = (docs.withColumn("to", block).join(broadcast_if_small(settled(heads)), F.col("to") == F.col("own"))
             .withColumn("to", F.explode(F.coalesce(sent, F.array(own)))))
    order = Window.partitionBy("to.block").orderBy("to.late", id_, F.xxhash64(text))
    return (dealt.select(*docs.columns, "to", F.lead(F.struct(*columns)).over(order).alias("next"))
            .where("to.late = 0").drop("to"))


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how alike they and the next document are.

    The edited copy ends with the beginning of the next document in place of
    its own second half.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, sf_dir).select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    docs = docs.withColumn("hashes", paragraph_hashes(F.col("text")))
    docs = docs.withColumn("print", fingerprint(F.col("hashes"))).drop("hashes")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next.text", F.lit(1), half))
    pairs = (with_next(docs, "doc_id", "text", ["text", "print"]).withColumn("edited", edited)
             .select("doc_id", "n_chars", "print", F.col("next.print").alias("next_print"), "edited")
             .withColumn("hashes", paragraph_hashes(F.col("edited")))
             .withColumn("edited_print", fingerprint(F.col("hashes"))))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        as_text(F.col("print")).alias("fingerprint"),
                        as_text(F.col("edited_print")).alias("edited_fingerprint"),
                        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
