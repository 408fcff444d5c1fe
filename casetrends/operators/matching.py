"""Pair names that two sources spell differently, each with at most one of the other source.

Two kinds of evidence count. Names are compared by their words, rare words weighing more, and by
initials ("UK"). Figures that both sources report, such as case counts, tell apart names that
share words and can support a pair that shares none ("Holy See", "Vatican City"). Pairs that are
each other's best are taken first, then the best among the rest, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.operators.graph import written

#: A pair needs so much of the shorter name's weight in common, or else figures so close to equal.
LEAST_NAME, LEAST_FIGURES = 0.5, 0.9
#: Figures are looked up by size, in steps of this share.
STEP = 0.1
ACCENTS = ("àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy")
SMALL_WORDS = ("and", "of", "the")


def _words(name: str) -> Column:
    """A name's different words in lower case, and its initials (marked by a dot) or itself if it may be some."""
    plain = F.translate(F.lower(F.col(name)), *ACCENTS)
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.isin(*SMALL_WORDS))
    initials = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    short = F.when(F.size(words) > 1, initials).when(F.length(plain) <= 4, plain)
    return F.array_distinct(F.concat(words, F.when(short.isNotNull(), F.array(F.concat(F.lit("."), short))).otherwise(F.array())))


def name_pairs(first: DataFrame, second: DataFrame, figures: int = 0) -> DataFrame:
    """Pairs of names that only ``first`` and only ``second`` has, with ``score`` (0 to 1).

    Both tables have a column ``name`` and as many columns ``f0``, ``f1``, ... as ``figures`` says;
    of repeated names one row counts. Returns ``first_name``, ``second_name`` and ``score``.
    """
    columns = [f"f{k}" for k in range(figures)]
    sides = []
    for own, other in ((first, second), (second, first)):
        own = own.where(F.col("name").isNotNull()).groupBy("name").agg(*(F.max(c).alias(c) for c in columns)) if columns else own.select("name").distinct()
        sides.append(written(own.join(other.select("name"), "name", "left_anti").withColumn("words", _words("name")), "names"))

    # A word is worth less the more names have it.
    words = [side.select("name", F.explode("words").alias("word")) for side in sides]
    worth = words[0].union(words[1]).groupBy("word").agg((1 / F.count("*")).alias("worth"))
    weighed = [written(w.join(worth, "word"), "names") for w in words]
    own = F.sum("worth").over(Window.partitionBy("name").orderBy("worth", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    named = []
    for k in (0, 1):
        total = weighed[k].where("word NOT LIKE '.%'").groupBy("name").agg(F.sum("worth").alias("total"))
        # The most frequent words of a name cannot make up the least share by themselves, so they find no pairs.
        rare = weighed[k].withColumn("rest", own).join(total, "name").where(
            (F.col("rest") >= LEAST_NAME * F.col("total") * 0.999) | F.col("word").startswith(".")).select("name", "word")
        named.append(rare.join(weighed[1 - k].select(F.col("name").alias("other"), "word"), "word").select(
            *(("name", "other") if k == 0 else (F.col("other").alias("name"), F.col("name").alias("other")))))
    pairs = named[0].union(named[1])
    if columns:
        # Equal or nearly equal figures lie in the same step or in neighbouring ones.
        step = [F.floor(F.log1p(F.greatest("f0", F.lit(0))) / STEP).alias("step")]
        near = sides[0].where("f0 >= 0").select("name", *step).join(
            sides[1].where("f0 >= 0").select(F.col("name").alias("other"), F.explode(F.transform(
                F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: d + F.floor(F.log1p(F.col("f0")) / STEP))).alias("step")), "step")
        pairs = pairs.union(near.select("name", "other"))

    left = sides[0].select("name", F.col("words").alias("a"), *(F.col(c).alias(f"{c}a") for c in columns))
    right = sides[1].select(F.col("name").alias("other"), F.col("words").alias("b"), *(F.col(c).alias(f"{c}b") for c in columns))
    both = pairs.distinct().join(left, "name").join(right, "other")
    common = both.select("name", "other", F.explode(F.array_intersect("a", "b")).alias("word")).join(worth, "word").groupBy("name", "other").agg(
        F.sum(F.when(~F.col("word").startswith("."), F.col("worth"))).alias("shared"), F.max(F.col("word").startswith(".")).alias("initials"))
    totals = [w.where("word NOT LIKE '.%'").groupBy("name").agg(F.sum("worth").alias("total")) for w in weighed]
    close = F.lit(0.0)
    for c in columns:
        # The ratio of the smaller to the larger; an unknown figure is no evidence.
        a, b = (F.greatest(F.col(f"{c}{s}"), F.lit(0)) + 1 for s in "ab")
        known = F.col(f"{c}a").isNotNull() & F.col(f"{c}b").isNotNull()
        close = close + F.when(known, F.least(a, b) / F.greatest(a, b)).otherwise(0.0) / len(columns)
    scored = (both.join(common, ["name", "other"], "left").join(totals[0].toDF("name", "total_a"), "name", "left")
              .join(totals[1].toDF("other", "total_b"), "other", "left")
              .select("name", "other", close.alias("figures"), F.greatest(
                  F.coalesce(F.col("shared") / F.least("total_a", "total_b"), F.lit(0.0)),
                  F.when(F.col("initials"), 1.0).otherwise(0.0)).alias("alike")))
    open_ = written(scored.where((F.col("alike") >= LEAST_NAME) | (F.col("figures") >= LEAST_FIGURES)).select(
        "name", "other", ((F.col("alike") + F.col("figures")) / (2 if columns else 1)).alias("score")), "names")

    found = None
    while found is None or not open_.isEmpty():
        best = [Window.partitionBy(c).orderBy(F.desc("score"), "name", "other") for c in ("name", "other")]
        taken = written(open_.withColumn("p", F.row_number().over(best[0])).withColumn("q", F.row_number().over(best[1]))
                        .where("p = 1 AND q = 1").drop("p", "q"), "names")
        found = taken if found is None else found.union(taken)
        open_ = written(open_.join(taken.select("name"), "name", "left_anti").join(taken.select("other"), "other", "left_anti")
                        .select("name", "other", "score"), "names")
    return found.toDF("first_name", "second_name", "score")
