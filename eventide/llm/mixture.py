"""Mixing a corpus to target weights over a tree of domains, languages and sources.

Every node of the tree passes its token budget on to its children in proportion
to their weights.  A child cannot use more than its own tokens times the allowed
number of epochs; what it leaves goes to its siblings first, and only what a
whole family cannot use goes back to the family's siblings.  A leaf then takes
all of its documents for the full epochs of its budget, and for the rest a
prefix of them in a seeded order that differs from epoch to epoch.  The prefix
ends as near to the budget as it can, before or after the document that crosses
it; documents of twice the rest or more would always miss it by more than leaving
them out, so that order goes without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 4
SMOOTHING = 0.7
SEED = 17
STEPS = 4096  # parts of a leaf's order whose token sums are added up first

# How much more or less often text is wanted than its smoothed share gives.
CORPUS_WEIGHTS = {"_domain": {"short": 0.5, "article": 1.0, "long": 1.5}}


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """Add each leaf's ``budget`` in tokens to ``leaves`` (the level columns, ``tokens`` and ``most``).

    A node weighs its tokens to the power of ``smoothing``, times the factor that
    ``weights[level]`` gives for its value (1 if none).  ``total`` is the budget
    of the whole tree, by default all tokens there are.
    """
    whole = Window.partitionBy(F.lit(0))
    nodes = leaves.withColumn("budget", F.least(F.lit(total).cast("double") if total is not None else F.sum("tokens").over(whole),
                                                F.sum("most").over(whole)).cast("double"))
    for i, level in enumerate(levels):
        # The children of one parent; each child's values are repeated on its leaves.
        own = Window.partitionBy(*levels[:i + 1])
        factors = weights.get(level) or {"": 1.0}
        factor = F.coalesce(F.create_map(*[F.lit(x) for kv in factors.items() for x in kv])[F.col(level)], F.lit(1.0))
        nodes = (nodes.withColumn("_most", F.sum("most").over(own).cast("double"))
                 .withColumn("_weight", factor * F.pow(F.sum("tokens").over(own), F.lit(smoothing)))
                 .withColumn("_one", (F.row_number().over(own.orderBy(*levels)) == 1).cast("int")))
        # Children fill up in the order of what they can use per unit of weight.
        # The highest level that any of these steps reaches is the common one.
        filled = Window.partitionBy(*levels[:i]) if i else whole
        order = filled.orderBy(F.col("_most") / F.col("_weight"), *levels)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(0, Window.unboundedFollowing)
        reach = ((F.col("budget") - F.coalesce(F.sum(F.col("_most") * F.col("_one")).over(before), F.lit(0.0)))
                 / F.sum(F.col("_weight") * F.col("_one")).over(after))
        nodes = (nodes.withColumn("_reach", F.when(F.col("_one") == 1, reach))
                 .withColumn("budget", F.least("_most", F.col("_weight") * F.max("_reach").over(filled))))
    return nodes.drop("_most", "_weight", "_one", "_reach")


def _seeded(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("_content"))


def mix_to_weights(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]] | None = None,
                   total: float | None = None, key: str = "doc_id", text: str = "text", max_epochs: int = MAX_EPOCHS,
                   smoothing: float = SMOOTHING, seed: int = SEED, epoch: str = "epoch") -> DataFrame:
    """``docs`` in the wanted mixture: a row for each epoch in which a document is used.

    The columns of ``docs`` stay, and ``epoch`` counts from 1.  Tokens are words.
    Null level values form a node of their own.  Documents without words take no
    budget and follow their leaf's order; a leaf without any word is left out.
    Rows with equal key and text share their place in the order.
    """
    leaf = [f"_leaf{i}" for i in range(len(levels))]
    own = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(n) for c, n in zip(levels, leaf)]
    content = F.xxhash64(key, text).alias("_content")
    tokens = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).alias("tokens")
    rows = docs.select(*own, content, tokens).checkpoint()

    sizes = rows.groupBy(*leaf).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").withColumn("most", F.col("tokens") * max_epochs)
    shares = share_budget(sizes, leaf, {n: (weights or {}).get(c, {}) for c, n in zip(levels, leaf)}, total, smoothing)
    plan = (shares.withColumn("full", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
            .withColumn("rest", F.greatest(F.col("budget") - F.col("full") * F.col("tokens"), F.lit(0.0)))
            .select(*leaf, "full", "rest").checkpoint())
    fits = F.col("tokens") < 2 * F.col("rest")

    # The place in the order at which the rest of the budget is used up: first the
    # step in which it falls, by token sums, then the exact row inside that step.
    placed = (rows.join(plan, leaf).where(fits).withColumn("at", _seeded(F.col("full"), seed))
              .withColumn("step", F.floor((F.col("at") / F.lit(2.0 ** 64) + 0.5) * STEPS)))
    sums = placed.groupBy(*leaf, "rest", "step").agg(F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy(*leaf).orderBy("step")
    steps = (sums.withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens"))
             .where("before <= rest AND before + tokens > rest").select(*leaf, "step", "before"))
    inside = Window.partitionBy(*leaf).orderBy("at")
    last = (placed.join(steps, [*leaf, "step"]).groupBy(*leaf, "rest", "before", "at").agg(F.sum("tokens").alias("tokens"))
            .withColumn("used", F.col("before") + F.sum("tokens").over(inside))
            .groupBy(*leaf).agg(F.max(F.when(F.expr("used <= rest OR used - rest < rest - (used - tokens)"), F.col("at"))).alias("cut"),
                                F.min("at").alias("start")))
    # Without a step that crosses the budget, all documents that fit are taken.
    cut = F.coalesce("cut", F.col("start") - 1, F.lit((1 << 63) - 1))
    plan = plan.join(last, leaf, "left").select(*leaf, "full", "rest", cut.alias("cut")).checkpoint()

    chosen = (docs.select(F.struct("*").alias("_row"), *own, content, tokens).join(plan, leaf)
              .withColumn("_times", F.col("full") + F.when(fits & (_seeded(F.col("full"), seed) <= F.col("cut")), 1).otherwise(0)))
    return (chosen.where("_times > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != epoch], F.col("_epoch").alias(epoch)))


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_domain``: short notes, articles or long documents, by the length of the text."""
    size = F.coalesce(F.char_length("text"), F.lit(0))
    return docs.withColumn("_domain", F.when(size < 1000, "short").when(size < 10_000, "article").otherwise("long"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed over length class, language and source: a row per document and epoch."""
    docs = read_table(spark, base_dir, "documents")
    return mix_to_weights(with_domain(docs), ["_domain", "lang", "source"], CORPUS_WEIGHTS).drop("_domain")
