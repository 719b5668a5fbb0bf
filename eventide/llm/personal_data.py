r"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks give the base spans, which always count.
Looser patterns propose further, overlapping candidates, such as addresses with
blanks around the at sign or card numbers with a mistyped digit.  Boosted trees
learn from the strict matches what format and context personal data have, and
each kind's threshold is calibrated on all candidates of the corpus: the added
spans look like base spans and come with the wanted precision.

Everything runs as Spark SQL expressions.  The patterns are written with
possessive quantifiers and look-behinds, so a text of any length takes linear
time; they match the same spans as their plain forms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.boosted_trees import as_sql, fit_trees, predict
from eventide.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){2}[ ./_-]{1,3}[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\(|00)?[0-9]{1,4}\)?(?:[ ()./-]{1,3}[0-9]{2,5}){2,4}(?![0-9])",
}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# What a strict match must pass, in SQL over the match ``m``.
CHECKS = {
    "email": "true",
    "ip": rf"m rlike r'^{_PART}(?:\.{_PART}){{3}}$'",
    "card": "char_length(regexp_replace(m, '[ -]', '')) BETWEEN 12 AND 19 AND luhn_check(regexp_replace(m, '[ -]', ''))",
    "phone": "char_length(regexp_replace(m, '[^0-9]', '')) BETWEEN 9 AND 15",
}


def _side(char: str) -> str:
    return (f"CASE WHEN {char} IS NULL OR {char} = '' THEN 0 WHEN {char} rlike '\\\\s' THEN 1 WHEN {char} rlike '[.,;]' THEN 2 "
            f"WHEN {char} rlike '[0-9]' THEN 3 WHEN {char} rlike '\\\\p{{L}}' THEN 4 ELSE 5 END")


# Format and context, as small numbers.  The marks that tell strict from loose forms are left out on purpose.
FEATURES = {
    "kind": "kind",
    "digits": "least(char_length(regexp_replace(m, '[^0-9]', '')), 24)",
    "letters": "least(char_length(regexp_replace(m, '[^A-Za-z]', '')) div 8, 5)",
    "groups": "least(size(split(m, '[^0-9A-Za-z]+')), 9)",
    "brackets": "CAST(m rlike '[()]' AS INT)",
    "blanks": "CAST(m rlike ' ' AS INT)",
    "side_before": _side("right(before, 1)"),
    "side_after": _side("after"),
    "named": "CAST(lower(before) rlike 'mail|phone|tel|call|fax|card|visa|ip|host|addr' AS INT)",
}
PRECISION = 0.9


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All proposed spans, and one row without a span for each document that has none.

    Columns: ``row``, ``id``, ``kind`` (place in ``KINDS``), ``start`` and ``end``
    in code points, the features, and three flags: ``valid`` (the match has the
    strict form), ``base`` (the strict pattern found it) and ``apart`` (it overlaps
    no base span).  ``row`` tells rows apart that share a key; null texts have no
    span.
    """
    patterns = [table[kind] for kind in KINDS for table in (STRICT, LOOSE)]
    body = F.coalesce(text, F.lit("")).alias("body")
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), body).select(
        "*", *[F.regexp_extract_all("body", F.lit(p), F.lit(0)).alias(f"m{g}") for g, p in enumerate(patterns)])

    # The matches and the text between them take turns, so lengths add up to places.
    def between(part: Column) -> Column:
        return F.struct(F.char_length(part).alias("size"), F.right(part, F.lit(24)).alias("before"), F.left(part, F.lit(1)).alias("after"))

    def turns(g: int, pattern: str) -> Column:
        pieces = F.transform(F.split("body", pattern, -1), between)
        both = F.zip_with(F.col(f"m{g}"), pieces, lambda m, gap: F.struct(F.lit(g).alias("g"), m.alias("m"), gap.alias("gap")))
        return F.when(F.size(f"m{g}") > 0, both).otherwise(F.array().cast("array<struct<g:int,m:string,gap:struct<size:int,before:string,after:string>>>"))

    rows = found.select("row", "id", F.posexplode_outer(F.concat(*[turns(g, p) for g, p in enumerate(patterns)])).alias("pos", "x"))
    order = Window.partitionBy("row", "g").orderBy("pos")
    size = F.coalesce(F.char_length("m"), F.lit(0))
    spans = (rows.select("row", "id", "pos", "x.g", "x.m", "x.gap.*").repartition("row")
             .withColumn("end", F.sum(F.col("size") + size).over(order)).withColumn("start", F.col("end") - size)
             .withColumn("after", F.lead("after").over(order)).where("pos IS NULL OR m IS NOT NULL"))
    valid = "CASE kind " + " ".join(f"WHEN {i} THEN m rlike r'^(?:{STRICT[k]})$' AND {CHECKS[k]}" for i, k in enumerate(KINDS)) + " ELSE false END"
    spans = (spans.withColumn("kind", F.when(F.col("pos").isNotNull(), F.expr("g div 2").cast("int")))
             .withColumn("valid", F.expr(valid)).withColumn("base", F.col("valid") & (F.col("g") % 2 == 0)))
    place = Window.partitionBy("row").orderBy("start", "end", "g")
    earlier, later = place.rowsBetween(Window.unboundedPreceding, -1), place.rowsBetween(1, Window.unboundedFollowing)
    apart = ((F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(earlier), F.lit(0)) <= F.col("start"))
             & F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(later) >= F.col("end"), F.lit(True)))
    return spans.select("row", "id", "kind", "start", "end", "valid", "base", (apart & ~F.col("base")).alias("apart"),
                        *[F.expr(e).alias(f) for f, e in FEATURES.items() if f != "kind"])


def fit_selection(candidates: DataFrame, precision: float = PRECISION) -> tuple[str, dict[int, float]]:
    """A SQL expression for how much a candidate looks like a base span, and each kind's threshold.

    All candidates count, except loose matches on top of base spans.  They are
    added up per combination of features, of which there is a bounded number.
    """
    names = list(FEATURES)
    table = np.array([[float(v) for v in r] for r in candidates.where("kind IS NOT NULL AND (base OR apart)").groupBy(*names)
                      .agg(F.sum(F.col("valid").cast("int")), F.count("*")).orderBy(*names).collect()]).reshape(-1, len(names) + 2)
    x, positive, count = table[:, :-2], table[:, -2], table[:, -1]
    trees = fit_trees(x, positive, count)
    score, thresholds = predict(trees, x), {}
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[:, 0] == kind)
        own = own[np.argsort(-score[own], kind="stable")]
        good = np.flatnonzero(np.cumsum(positive[own]) >= precision * np.cumsum(count[own]))
        thresholds[kind] = float(score[own][good[-1]]) - 1e-9 if len(good) else 2.0
    return as_sql(trees, names), thresholds


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = PRECISION) -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``spans``, an array of ``start``, ``kind``, ``end`` and ``base``.

    Spans are ordered by start, then kind.  Added spans never overlap a base span.
    """
    candidates = find_candidates(docs, key, text).checkpoint()
    score, thresholds = fit_selection(candidates, precision)
    least = F.element_at(F.array(*[F.lit(thresholds[i]) for i in range(len(KINDS))]), F.col("kind") + 1)
    chosen = candidates.withColumn("taken", F.col("base") | (F.col("apart") & (F.expr(score) >= least)))
    span = F.struct("start", "kind", "end", "base")
    return chosen.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_set(F.when(F.col("taken"), span))).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts and digest of the base spans, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.base AND s.kind = {i})) AS LONG)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
