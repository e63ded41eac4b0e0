"""Filters documents by simple rules whose cutoffs have a proven error rate.

For each stratum and rule, labelled documents show how many good ones a cutoff
would reject. The strictest cutoff is taken whose rejection rate is below a limit
by an exact binomial test, corrected for the number of tests. All steps are Spark
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space that parts words, and characters that count as symbols.
SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words of a window that counts as repeated.
PHRASE = 5

#: Steps into which the range of a measure, 0 to 1, is cut to find its cutoff.
STEPS = 200


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that the text holds twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    count = F.size(words) - PHRASE + 1
    windows = lambda h: F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(PHRASE))))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashed: Column) -> Column:
        ordered = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, k: F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)) | ((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == e["h"]))))
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct((a["n"] + i + PHRASE - F.greatest(a["end"], i)).alias("n"), (i + PHRASE).alias("end")), lambda a: a["n"])

    return let(hashes, lambda h: let(windows(h), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def word_counts(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return {
        "n_words": F.size(words),
        "word_chars": F.length(without(text, SPACE)),
        "n_symbols": F.length(text) - F.length(without(text, SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words, repeated_words),
        "n_capitals": F.length(text) - F.length(without(text, CAPITALS)),
        "n_calls": F.length(text) - F.length(without(text, "!")),
    }


#: Measures from 0 to 1, higher where a text is worse.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "lines": "n_dup_lines / (n_dup_lines + 5)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "calls": "n_calls / (n_calls + greatest(n_words, 1))",
}


def log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series at n + 8, which is exact to 12 digits."""
    x = n + 8.0
    series = x * F.log(x) - x + 0.5 * F.log(x * 6.283185307179586) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - reduce(lambda a, i: a + F.log(n + float(i)), range(2, 9), F.log(n + 1.0))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` tries at ``rate``; 1 where ``k`` is not below the mean.

    Terms are summed downwards from ``k``; those left out are too small to matter.
    """
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    least = F.greatest(F.lit(1), F.floor(k - 12 * F.sqrt(n * rate) - 50)).cast("long")
    steps = F.when(k >= 1, F.sequence(k.cast("long"), least, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * i * (1 - rate) / ((n - i + 1) * rate)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    return F.when(k >= n * rate, 1.0).otherwise(top * F.aggregate(steps, zero, add, lambda a: a["sum"]))


def safe_cutoffs(labelled: DataFrame, false_rejections: float, risk: float) -> DataFrame:
    """The strictest proven cutoffs of each stratum, as a map from measure to step.

    ``labelled`` has ``stratum``, ``good`` and the measures. All cutoffs of a stratum
    together reject at most a share ``false_rejections`` of its good documents; the
    chance that any of these statements is wrong is at most ``risk``. Measures without
    a proven cutoff are left out. Cutoffs are tested from the mildest on, so their
    number needs no correction.
    """
    good = labelled.where("good")
    levels = good.select("stratum", F.explode(F.map_from_arrays(F.array(*map(F.lit, MEASURES)), F.array(*(F.ceil(F.col(m) * STEPS).cast("int") for m in MEASURES)))).alias("measure", "step"))
    counts = levels.groupBy("stratum", "measure", "step").agg(F.count("*").alias("n"))
    own = Window.partitionBy("stratum", "measure")
    above = F.coalesce(F.sum("n").over(own.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tests = counts.select("stratum", "measure", "step", F.sum("n").over(own).cast("double").alias("all"), above.cast("double").alias("above"))
    strata = good.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    chance = binomial_tail(F.col("all"), F.col("above"), false_rejections / len(MEASURES))
    proven = tests.join(F.broadcast(strata)).where(chance <= risk / (F.col("strata") * len(MEASURES)))
    cutoffs = proven.groupBy("stratum", "measure").agg(F.min("step").alias("step"))
    return cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "step"))).alias("cutoffs"))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts and measures of every document; a null stratum is one of its own."""
    counted = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), *(c.cast("long").alias(n) for n, c in word_counts(F.col(text_col)).items()))
    return counted.withColumns({name: F.expr(rule) for name, rule in MEASURES.items()})


def apply_rules(rows: DataFrame, labels: DataFrame, false_rejections: float = 0.05, risk: float = 0.05) -> DataFrame:
    """Judge measured documents: ``base_failed`` and ``kept`` are added.

    ``labels`` has ``doc_id`` and ``good``. A document fails at once with fewer than ten
    words or with more than a fifth of them in repeated windows, and else where a
    measure is above its stratum's cutoff. A stratum with few good labels has no proven
    cutoff, and keeps every document that does not fail at once.
    """
    cutoffs = safe_cutoffs(rows.join(labels, "doc_id"), false_rejections, risk)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = reduce(lambda a, b: a | b, (F.coalesce(F.ceil(F.col(m) * STEPS) > F.col("cutoffs")[m], F.lit(False)) for m in MEASURES))
    return rows.join(cutoffs, "stratum", "left").withColumn("base_failed", base).withColumn("kept", ~base & ~above).drop("cutoffs")
