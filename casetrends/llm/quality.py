"""Text quality from rules that vote, weighed by how reliable each proves to be.

A single rule is often wrong, so a text need not pass them all. Each rule calls a text good
or bad, or abstains. How often a rule is right about good and about bad texts is estimated
from the votes alone: texts are first judged with equal trust in all rules, each rule is
then measured against these judgements, and so on until they agree. A text's quality is the
probability that it is good, given its votes.

Everything runs as Spark SQL expressions. The estimation works on a table of vote patterns,
whose size depends on the number of rules and not on that of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.names import ASCII_WHITESPACE
from casetrends.llm.tables import stored, table

#: Words in the windows that tell repeated passages.
WINDOW = 8
#: Rules: what is measured, and where it counts as good and as bad. Between the bounds a rule abstains.
RULES: dict[str, tuple[str, str, str]] = {
    "length": ("n_words", "value >= 50", "value < 30"),
    "word_length": ("word_chars / n_words", "value BETWEEN 3.5 AND 7", "value < 2.5 OR value > 9"),
    "symbols": ("n_symbols / n_words", "value < 0.02", "value > 0.1"),
    "marks": ("(word_chars - n_letters) / n_words", "value < 0.4", "value > 0.8"),
    "capitals": ("n_capitals / n_letters", "value < 0.1", "value > 0.3"),
    "sentences": ("n_sentence_lines / n_lines", "value > 0.7", "value < 0.3"),
    "repeated_lines": ("n_dup_lines / n_lines", "value < 0.05", "value > 0.3"),
    "repeated_words": ("n_repeat_words / n_words", "value < 0.05", "value > 0.2"),
    "variety": ("n_different_words / sqrt(n_words)", "value > 5", "value < 3"),
}
#: Assumed before any text is seen: the share of good texts, and how often a vote on a good and on a
#: bad text is right. A rule looks for one fault of many, so most bad texts pass it.
SHARE, TRUST = 0.5, (0.95, 0.5)
#: Votes of that trust that each rule starts with, so that no estimate reaches 0 or 1.
PRIOR_VOTES = 10.0
ROUNDS, CLOSE = 50, 1e-3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.transform(F.array(value), use)[0]


def _windows(hashes: Column) -> Column:
    """A hash of each window of ``WINDOW`` items, built from those of its halves."""
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    step = 1
    while step < WINDOW:
        hashes, step = _once(hashes, joined(step)), step * 2
    return _once(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))


def _covered(windows: Column) -> Column:
    """Words that lie in windows found twice or more."""
    def places(s: Column) -> Column:
        same = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["hash"] == x["hash"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["place"]))

    def total(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda x, y: x + y)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_once(_once(placed, places), total))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts for every row: ``key`` and the columns that ``RULES`` use.

    Words are separated by ASCII white space. ``n_dup_lines`` are lines with a word that equal an
    earlier line, ``n_repeat_words`` words in ``WINDOW``-word windows found twice or more in the
    text. A null text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    space = F.lit(ASCII_WHITESPACE)

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                        _once(F.transform(w, lambda x: F.xxhash64(x)), of_hashes).alias("h"))

    def of_hashes(h: Column) -> Column:
        return F.struct(F.size(F.array_distinct(h)).alias("n_different_words"), _once(_windows(h), _covered).alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(F.transform(x, lambda y: F.xxhash64(y))))).alias("n_dup_lines"),
                        F.size(F.filter(x, lambda y: F.right(F.rtrim(y, space), F.lit(1)).isin(*".!?\""))).alias("n_sentence_lines"))

    def count(pattern: str) -> Column:
        return F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))

    own = F.array_remove(F.split(F.regexp_replace(whole, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, space) != "")
    found = docs.select(F.col(key).alias("key"), _once(own, of_words).alias("w"), _once(lines, of_lines).alias("l"),
                        F.regexp_count(whole, F.lit("[#*$%&|<>]")).alias("n_symbols"), count(r"\p{L}+").alias("n_letters"), count(r"\p{Lu}+").alias("n_capitals"))
    counts = found.select("key", "w.n_words", "w.word_chars", "w.h.*", "l.*", "n_symbols", "n_letters", "n_capitals")
    return counts.select(F.col("key").alias(key), *(F.col(c).cast("long").alias(c) for c in counts.columns[1:]))


def votes() -> list[Column]:
    """Each rule's vote on measured rows: 1 for good, -1 for bad, 0 if it abstains or has nothing to measure."""
    out = []
    for name, (value, good, bad) in RULES.items():
        for part in (" / n_words", " / n_letters", " / n_lines"):
            value = value.replace(part, f" / nullif({part[3:]}, 0)")
        value = value.replace("sqrt(n_words)", "nullif(sqrt(n_words), 0)")
        good, bad = (x.replace("value", f"({value})") for x in (good, bad))
        out.append(F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {good} THEN 1 WHEN {bad} THEN -1 ELSE 0 END").alias(name))
    return out


class Trust:
    """Share of good texts, and for each rule how often its votes on good and on bad texts are right."""

    def __init__(self, share: float = SHARE, right: dict[str, tuple[float, float]] | None = None):
        self.share, self.right = share, right or dict.fromkeys(RULES, TRUST)

    def quality(self) -> Column:
        """Probability that a text is good, from the votes in columns named like the rules."""
        odds = [math.log(self.share / (1 - self.share))]
        for good, bad in self.right.values():
            odds += [math.log((1 - good) / bad), 0.0, math.log(good / (1 - bad))]
        # As one array the numbers are data: Spark need not compile the plan anew when they change.
        odds = F.lit(odds)
        total = F.get(odds, F.lit(0))
        for k, name in enumerate(self.right):
            total = total + F.get(odds, F.col(name) + (3 * k + 2))
        return 1 / (1 + F.exp(-total))


def learned(patterns: DataFrame) -> Trust:
    """Estimates from vote patterns and how many texts have each (column ``texts``)."""
    trust = Trust()
    for _ in range(ROUNDS):
        good = F.col("texts") * F.col("quality")
        bad = F.col("texts") - good
        sums = patterns.withColumn("quality", trust.quality()).agg(
            F.sum(good).alias("good"), F.sum("texts").alias("texts"),
            *(F.sum(F.when(F.col(name) == vote, amount).otherwise(0.0)).alias(f"{name} {kind} {vote}")
              for name in RULES for kind, amount in (("good", good), ("bad", bad)) for vote in (1, -1))).first()
        if not sums["texts"]:
            return trust

        def rate(name: str, kind: str, vote: int) -> float:
            right, wrong = sums[f"{name} {kind} {vote}"], sums[f"{name} {kind} {-vote}"]
            return (right + PRIOR_VOTES * TRUST[vote < 0]) / (right + wrong + PRIOR_VOTES)

        new = Trust((sums["good"] + PRIOR_VOTES * SHARE) / (sums["texts"] + PRIOR_VOTES),
                    {name: (rate(name, "good", 1), rate(name, "bad", -1)) for name in RULES})
        change = max(abs(a - b) for name in RULES for a, b in zip(new.right[name], trust.right[name]))
        trust = new
        if change < CLOSE:
            break
    return trust


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, votes and ``quality`` (0 to 1) of every row of ``docs``; see ``measured`` and ``RULES``.

    Also ``base_failed`` (under 20 words, or over 30 % of them repeated) and ``kept`` (not so, and a
    quality of at least 0.5). The rules are weighed by all rows that do not fail at once: they are
    to tell the others apart. A text without words fails. Repeated rows and keys are judged each
    on its own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(measured(docs, key, text).select("*", failed.alias("base_failed"), *votes()), "quality")
    patterns = stored(rows.where(~F.col("base_failed")).groupBy(*RULES).agg(F.count("*").alias("texts")), "votes")
    return rows.withColumn("quality", learned(patterns).quality()).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
