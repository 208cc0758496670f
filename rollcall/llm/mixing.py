"""Sample documents so that token shares meet target weights for several attributes at once.

Iterative proportional fitting (raking) turns separate targets for source, language and
topic into one sampling probability for each combination.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

TOPICS = 8
DENSE = 500_000  # most combinations of values that are raked in the driver's memory
_STEPS = 500


def with_topics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``topic`` and ``n_tokens``: the nearest of eight clusters of word use, and the words.

    The clusters are learned from all documents, those of equal word use counting once.
    With fewer than eight different ones there are as many topics. Null and empty texts
    have no topic and no tokens. Existing columns of these names are replaced.
    """
    texts = documents.drop("topic", "n_tokens", "_text", "_words", "_counts", "_use", "_cluster")
    texts = texts.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\s+").transform(texts)
    counted = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=128).transform(words)
    use = Normalizer(inputCol="_counts", outputCol="_use")
    # in a fixed order, as the first centres are drawn by place
    different = stored(
        counted.where(F.size("_words") > 0).select("_counts").distinct().sortWithinPartitions(F.xxhash64("_counts")),
        "word_use",
    )
    if different.isEmpty():
        assigned = counted.withColumns({"_use": F.lit(None), "_cluster": F.lit(None)})
    else:
        clusters = KMeans(featuresCol="_use", predictionCol="_cluster", k=TOPICS, seed=5, initMode="random", maxIter=10)
        clusters.setSolver("row")  # the other solver fails with fewer rows than clusters
        assigned = clusters.fit(use.transform(different)).transform(use.transform(counted))
    return assigned.withColumns(
        {
            "topic": F.when(F.size("_words") > 0, F.concat(F.lit("topic "), F.col("_cluster").cast("string"))),
            "n_tokens": F.size("_words").cast("long"),
        }
    ).drop("_text", "_words", "_counts", "_use", "_cluster")


def tempered_targets(sizes: DataFrame, column: str, size: str, power: float = 0.5) -> DataFrame:
    """Target weights in proportion to ``total ** power``, which lifts small values of a column.

    Returns ``value`` and ``weight``, one row for each value; null is a value like others.
    """
    total = F.coalesce(F.sum(size), F.lit(0)).cast("double")
    return sizes.groupBy(F.col(column).alias("value")).agg(F.pow(total, F.lit(power)).alias("weight"))


def rake(present: np.ndarray, targets: list[np.ndarray], total: float) -> np.ndarray:
    """Amounts that come closest to the target shares of every axis within what is present."""
    taken = present * (total / max(present.sum(), 1))
    for _ in range(_STEPS):
        before = taken
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(present.ndim) if a != axis)
            sums = taken.sum(axis=others, keepdims=True)
            wanted = (target * total).reshape([-1 if a == axis else 1 for a in range(present.ndim)])
            taken = np.minimum(present, taken * np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0))
        if np.abs(taken - before).max(initial=0) < 1e-6 * max(total, 1):
            break
    return taken


def _matched(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Left join on columns of different names, where null equals null."""
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs.items()]
    return left.join(right, same, "left").drop(*pairs.values())


def _raked_here(cells: DataFrame, names: list[str], total: float) -> DataFrame:
    """Rake all combinations in the driver's memory."""
    rows = cells.collect()
    values = [{v: i for i, v in enumerate(dict.fromkeys(row[name] for row in rows))} for name in names]
    places = tuple(np.array([own[row[name]] for row in rows], dtype=np.int64) for name, own in zip(names, values, strict=True))
    present = np.zeros([len(own) for own in values])
    present[places] = [row["_present"] for row in rows]
    targets = [np.zeros(len(own)) for own in values]
    for k, target in enumerate(targets):
        target[places[k]] = [row[f"_target_{k}"] for row in rows]
    taken = rake(present, targets, total)[places]
    schema = cells.select(*names, "_present", F.col("_present").alias("_taken")).schema
    table = [(*(row[name] for name in names), row["_present"], float(t)) for row, t in zip(rows, taken, strict=True)]
    return F.broadcast(cells.sparkSession.createDataFrame(table, schema))


def _raked_in_spark(cells: DataFrame, names: list[str], total: float, whole: float) -> DataFrame:
    """The steps of ``rake`` on a table, for any number of combinations."""
    taken = cells.withColumn("_taken", F.col("_present") * total / max(whole, 1))
    for _ in range(_STEPS):
        step = taken.withColumn("_before", F.col("_taken"))
        for k, name in enumerate(names):
            sums = step.groupBy(F.col(name).alias("_value")).agg(F.sum("_taken").alias("_sum"))
            factor = F.when(F.col("_sum") > 0, F.col(f"_target_{k}") * total / F.col("_sum")).otherwise(0.0)
            step = _matched(step, sums, {name: "_value"})
            step = step.withColumn("_taken", F.least("_present", F.col("_taken") * factor)).drop("_sum")
        step = stored(step, "raked")
        taken = step.drop("_before")
        if (step.agg(F.max(F.abs(F.col("_taken") - F.col("_before")))).first()[0] or 0) < 1e-6 * max(total, 1):
            break
    return taken.select(*names, "_present", "_taken")


def mix_to_targets(
    documents: DataFrame,
    targets: dict[str, DataFrame],
    size: str = "n_tokens",
    share: float = 0.5,
    id_column: str = "doc_id",
    seed: int = 1,
) -> DataFrame:
    """Add ``keep_probability`` and ``sampled`` to every document.

    ``targets`` gives for each column a table of ``value`` and ``weight``: the tokens wanted
    of each value, in proportion. Every value has its own target, however many there are;
    those without a weight are not wanted. About ``share`` of all tokens are sampled.
    A combination that has too few tokens is taken whole, and the others make up for it
    as far as they can. The choice depends on the id and ``seed`` alone, so rows that
    repeat an id in the same combination stay or go together.

    Up to ``DENSE`` combinations are raked in the driver's memory, more of them in Spark.
    """
    documents = documents.drop("keep_probability", "sampled")
    names = list(targets)
    cells = documents.groupBy(*names).agg(F.coalesce(F.sum(size), F.lit(0)).cast("double").alias("_present"))
    combinations = 1
    for k, target in enumerate(targets.values()):
        target = stored(target, "targets")
        count, weights = target.agg(F.count("*"), F.sum("weight")).first()
        part = F.col("weight") / max(weights or 0, 1e-12)
        cells = _matched(cells, target.select("value", part.alias(f"_target_{k}")), {names[k]: "value"})
        cells = cells.fillna(0.0, [f"_target_{k}"])
        combinations *= count + 1
    cells = stored(cells, "cells")
    whole = cells.agg(F.sum("_present")).first()[0] or 0
    if combinations <= DENSE:
        raked = _raked_here(cells, names, share * whole)
    else:
        raked = _raked_in_spark(cells, names, share * whole, whole)
    chance = F.when(F.col("_present") > 0, F.col("_taken") / F.col("_present")).otherwise(share)
    table = raked.select(*(F.col(n).alias(f"_of_{n}") for n in names), chance.alias("keep_probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) / float(1 << 53)
    return _matched(documents, table, {n: f"_of_{n}" for n in names}).withColumn(
        "sampled", draw < F.col("keep_probability")
    )


def balanced_mix(documents: DataFrame, share: float = 0.5) -> DataFrame:
    """Sampling decision for every document, with sources, languages and topics evened out.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``keep_probability`` and
    ``sampled``. Targets follow the square root of what each value holds now.
    """
    sizes = stored(with_topics(documents).select("doc_id", "source", "lang", "topic", "n_tokens"), "mix")
    targets = {name: tempered_targets(sizes, name, "n_tokens") for name in ("source", "lang", "topic")}
    return mix_to_targets(sizes, targets, share=share)
