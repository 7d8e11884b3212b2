"""Mixing documents to target shares of tokens per source, language and topic.

Tokens are summed per cell, one for each combination of the three, and the cells are raked:
scaled to the targets of one dimension after the other until all of them hold at once. A
cell's scale is the probability with which its documents are sampled. Only cells are
raked, so the cost of a round does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written

DIMENSIONS = ("source", "lang", "topic")
MOST_ROUNDS = 30
# Largest relative distance from a target share at which raking ends.
TOLERANCE = 1e-3
# Cells that fall short of their target and are kept whole hold at most this share of the weight.
SHORT = 0.005
# Topics by what a text holds, the first that matches; all other texts are prose.
TOPICS = {"notice": r"(?i)all rights reserved|copyright|licen[cs]e",
          "record": r"[0-9]{3}|@",
          "table": r" \| "}


def topic_of(text: Column, topics: Mapping[str, str]) -> Column:
    """The name of the first pattern that occurs in the text, otherwise ``prose``."""
    return F.coalesce(*(F.when(text.rlike(pattern), F.lit(name))
                        for name, pattern in topics.items()), F.lit("prose"))


def described(docs: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """The rows of ``docs`` as one column ``row``, with their cell and their ``tokens``:
    the words of the whole text. A null source or language is a value of its own."""
    text = F.coalesce(F.col("text"), F.lit(""))
    known = [F.coalesce(F.col(name).cast("string"), F.lit("(none)")).alias(name)
             for name in ("source", "lang")]
    return docs.select(F.struct("*").alias("row"), *known, topic_of(text, topics).alias("topic"),
                       F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares between the natural ones (power 1) and equal ones (power 0)."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    whole = totals.agg(F.sum("part").alias("whole"))
    return totals.join(F.broadcast(whole)).select(
        dimension, (F.col("part") / F.col("whole")).alias(f"{dimension}_share"))


def rake(cells: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Add ``weight`` to cells (``tokens`` and, per dimension, its value and target
    ``<dimension>_share``): tokens scaled by one factor per value, so that the weights of
    every value sum to its share."""
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(MOST_ROUNDS):
        far = []
        for dimension in dimensions:
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("sum"))
            ratio = F.col(f"{dimension}_share") / F.col("sum")
            cells = (cells.join(sums, dimension)
                     .withColumn("weight", F.col("weight") * ratio)
                     .withColumn(f"{dimension}_far", F.abs(ratio - 1)).drop("sum"))
            far.append(f"{dimension}_far")
        cells = written(cells, "raked-cells")
        worst = cells.agg(F.max(F.greatest(*far))).first()[0]
        cells = cells.drop(*far)
        if worst is None or worst < TOLERANCE:
            break
    return cells


def largest_scale(raked: DataFrame) -> DataFrame:
    """``most``: the weight per token at which a cell is kept whole. It is the largest there
    is once the scarcest cells, with ``SHORT`` of the weight together, are left aside."""
    ratio = F.col("weight") / F.col("tokens")
    # Steps of one percent: few rows, however many cells there are.
    steps = (raked.filter("weight > 0").groupBy(F.floor(F.log(ratio) * 100).alias("step"))
             .agg(F.sum("weight").alias("weight"), F.max(ratio).alias("ratio")))
    above = F.sum("weight").over(Window.orderBy(F.desc("step")))
    whole = F.sum("weight").over(Window.partitionBy())
    return (steps.select("ratio", (above > SHORT * whole).alias("large")).filter("large")
            .agg(F.max("ratio").alias("most")))


def mixed(docs: DataFrame, power: float = 0.85, targets: Mapping[str, DataFrame] | None = None,
          topics: Mapping[str, str] = TOPICS, seed: int = 1) -> DataFrame:
    """Every document with its sampling ``probability`` and whether it is ``sampled``.

    ``docs`` needs ``doc_id, text, lang, source``; the result holds each row whole, as
    ``row``, so that other columns cannot clash. ``targets`` may give a table of ``(value,
    <dimension>_share)`` per dimension, the shares summing to one over the values that
    occur; values without a share are not sampled. Other dimensions are tempered by
    ``power``. Probabilities are the largest that keep to the targets: one in the large cell
    that falls shortest. Rarer cells that fall even shorter are kept whole, so a few documents
    of a rare value do not decide how much of all others is kept.

    Null and empty texts have no tokens and take no share; they get the probability of
    their cell, or one if the whole cell is empty. The choice depends on ``doc_id`` and
    ``seed`` alone, so repeated rows stay together. An empty table gives no rows.
    """
    rows = described(docs, topics)
    cells = written(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    goals = {d: (targets or {}).get(d, tempered(cells, d, power)) for d in DIMENSIONS}
    full = reduce(lambda table, d: table.join(goals[d], d, "left"), DIMENSIONS,
                  cells.filter("tokens > 0"))
    full = full.fillna(0.0, [f"{d}_share" for d in DIMENSIONS])
    raked = rake(written(full, "mix-targets"))
    rates = written(raked.join(F.broadcast(largest_scale(raked))).select(
        *DIMENSIONS, F.least(F.lit(1.0), F.coalesce(
            F.try_divide(F.col("weight") / F.col("tokens"), "most"), F.lit(0.0)))
        .alias("probability")), "mix-rates")
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (rows.join(rates, list(DIMENSIONS), "left")
            .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .withColumn("sampled", draw < F.col("probability")))
