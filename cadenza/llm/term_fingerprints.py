"""Fingerprints of documents from their telling terms, comparable after heavy edits.

Terms that are neither rare nor frequent in the corpus make up the lexicon. A document is
known by the sorted distinct terms it shares with randomly drawn parts of the lexicon: each
part gives one hash, which stays the same as long as an edit touches none of its terms. The
parts are drawn in several sizes, so that for short and long texts alike some of them hold
just a few of the text's terms. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written

# Band of inverse document frequency: terms in at most half and at least one in 400 of all
# documents. So at most 400 times the mean number of distinct terms of a document lie in it.
MOST_COMMON, LEAST_COMMON = 1 / 2, 1 / 400
# Lexicon parts: PARTS disjoint ones at each level, which hold one in so many terms.
PARTS = 24
LEVELS = (24, 96, 384, 1536, 6144)
# Hex digits of a part's hash; zeros stand for a part without any term of the text.
DIGITS = 4
# Marks the fingerprint of a text without any term of the lexicon: a hash of all of it.
WHOLE = "="


def distinct_terms(text: str) -> str:
    """SQL for the 64-bit hashes of the distinct terms of the column ``text``: runs without blanks
    and ASCII punctuation, upper and lower case being one. A null text has none."""
    words = rf"split(lower(coalesce({text}, '')), r'[\s\p{{Punct}}]+')"
    return f"array_distinct(transform(filter({words}, w -> w != ''), w -> xxhash64(w)))"


def lexicon(texts: DataFrame, text: str = "text") -> list[int]:
    """Hashes of the terms of ``texts`` within the band; each row is one document."""
    rows = texts.count()
    band = (texts.select(F.explode(F.expr(distinct_terms(text))).alias("term"))
            .groupBy("term").count()
            .filter(F.col("count").between(rows * LEAST_COMMON, rows * MOST_COMMON)))
    return [term for term, in band.select("term").collect()]  # bounded as said above


def fingerprint(text: str, terms: Sequence[int]) -> Column:
    """The fingerprint of the text column ``text``, given the lexicon: a fixed number of hex digits,
    or, if no term of the text is in the lexicon, a hash of all of it. Equal texts have equal
    fingerprints."""
    # As SQL text the lexicon reaches Spark in one piece, not value by value.
    among = ", ".join(f"{term}L" for term in terms) or "null"
    known = F.expr(f"sort_array(filter({distinct_terms(text)}, t -> t in ({among})))")

    def parts(found: Column, level: int, size: int) -> Column:
        # A term's part is read from other bits of its hash at every level.
        part = lambda t: F.pmod(F.shiftrightunsigned(t, 12 * level), F.lit(size))
        placed = F.transform(F.filter(found, lambda t: part(t) < PARTS),
                             lambda t: F.struct(part(t).alias("part"), t.alias("term")))
        # The one-element array lets every part read the placed terms without placing them again.
        return F.transform(F.array(placed), lambda all_placed: F.transform(
            F.sequence(F.lit(0), F.lit(PARTS - 1)),
            lambda i: F.xxhash64(F.filter(all_placed, lambda t: t["part"] == i))))[0]

    digits = lambda h: F.when(h == F.xxhash64(F.array()), "0" * DIGITS).otherwise(
        F.lpad(F.hex(1 + F.pmod(h, F.lit(16 ** DIGITS - 1))), DIGITS, "0"))
    whole = F.concat(F.lit(WHOLE), F.hex(F.xxhash64(F.coalesce(text, F.lit("")))))
    return F.transform(F.array(known), lambda found: F.when(F.size(found) == 0, whole).otherwise(
        F.array_join(F.transform(F.concat(*[parts(found, level, size) for level, size
                                            in enumerate(LEVELS)]), digits), "")))[0]


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among the parts
    that hold a term of either text. A level counts by its empty parts, because parts that
    hold many terms of a text differ after any edit. Equal fingerprints give 1."""

    def level(number: Column) -> Column:
        digits = lambda text, i: F.substr(text, (number * PARTS + i) * DIGITS + 1, F.lit(DIGITS))
        pairs = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.struct(
            digits(one, i).alias("a"), digits(other, i).alias("b")))
        filled = F.filter(pairs, lambda p: (p["a"] != "0" * DIGITS) | (p["b"] != "0" * DIGITS))
        return F.transform(F.array(filled), lambda some: F.struct(
            F.size(some).alias("filled"),
            F.size(F.filter(some, lambda p: p["a"] == p["b"])).alias("same")))[0]

    levels = F.transform(F.sequence(F.lit(0), F.lit(len(LEVELS) - 1)), level)
    total = lambda name: F.aggregate(levels, F.lit(0), lambda sum_, x: sum_ + x[name] * (
        PARTS + 1 - x["filled"]))
    hashed = one.startswith(WHOLE) | other.startswith(WHOLE)
    return (F.when(one == other, 1.0).when(hashed, 0.0)
            .otherwise(total("same") / total("filled")).cast("double"))


def next_ids(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to the distinct non-null ``doc_id`` of ``ids``: the next smaller one, and for
    the smallest the largest.

    Ids are ordered within ranges; only one row per range is compared across them."""
    ranges = written(ids.repartitionByRange(F.desc("doc_id"))
                     .withColumn("range", F.spark_partition_id()), "document-order")
    first = ranges.groupBy("range").agg(F.max("doc_id").alias("first"))
    by_range = Window.orderBy("range")
    following = first.select("range", F.coalesce(
        F.lead("first").over(by_range), F.first("first").over(by_range)).alias("start"))
    inside = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    return (ranges.withColumn("after", F.lead("doc_id").over(inside)).join(following, "range")
            .withColumn("next_id", F.coalesce("after", "start")).drop("range", "after", "start"))


def edit_report(docs: DataFrame) -> DataFrame:
    """How the fingerprint of every row of ``docs`` (``doc_id``, ``text``) survives an edit.

    The edit replaces the last half of a text by as much of the beginning of the next document's,
    in descending order of ``doc_id``; the first document follows the last. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint``, and how alike the text's
    fingerprint is to that of the edited text (``near_edited``) and of the next document
    (``near_next``).

    A null text counts as empty. Repeated rows are reported each; as the next document, rows
    that share an id count once, with the smallest text. Rows without an id are followed by
    an empty text. An empty table gives no rows. Other columns are ignored.
    """
    terms = lexicon(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    order = next_ids(rows.filter("doc_id is not null").groupBy("doc_id")
                     .agg(F.max(half).alias("half")))
    # Both sides of the last join start from this one shuffle of the texts; only the beginnings
    # that are asked for move a second time.
    by_id = rows.filter("doc_id is not null").repartition("doc_id")
    following = (by_id.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("text").alias("text"))
                 .join(order, "next_id")
                 .select(F.col("doc_id").alias("before_id"), F.left("text", "half").alias("start"),
                         fingerprint("text", terms).alias("next_fingerprint")))
    # Rows without an id take no part in the order, nor in the shuffle on it.
    followed = by_id.join(following, F.col("doc_id") == F.col("before_id")).unionByName(
        rows.filter("doc_id is null").withColumn("start", F.lit(""))
        .withColumn("next_fingerprint", fingerprint("start", [])), allowMissingColumns=True)
    edited = F.concat(F.left("text", F.length("text") - half), F.left("start", half))
    printed = followed.select(
        "doc_id", "text", edited.alias("edited"), "next_fingerprint").select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), "next_fingerprint",
        fingerprint("text", terms).alias("fingerprint"),
        fingerprint("edited", terms).alias("edited_fingerprint"))
    # Likeness looks at every digit, so fingerprints are worked out and written before.
    return written(printed, "fingerprints").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
