"""Quality rules whose cutoff is chosen on labelled documents, with a guarantee on false rejections.

Each rule turns one measure of a text into a severity from 0 (as in ordinary
text) to 1 (beyond doubt); a document's severity is its worst. Documents at
or above a cutoff are rejected. In every stratum the cutoffs of a fixed list
are tested from the mildest on: how many documents labelled good would one
reject? The exact binomial tail says how surprising that few would be if more
than ``risk`` of all good documents were rejected. The last cutoff before the
first that fails is used. Tests in a fixed order that end at the first failure
need no correction among themselves, so the allowed ``doubt`` is shared among
strata only (Bonferroni): with probability ``1 - doubt`` no stratum loses more
than ``risk`` of its good documents. A stratum with too few labels gets no
cutoff and keeps everything.

All of it runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored

#: The longest share of good documents a stratum may lose, and the chance that some stratum loses more.
RISK, DOUBT = 0.01, 0.05

#: Cutoffs tested, the last one first.
CUTOFFS = [step / 10 for step in range(1, 11)]

MIN_WORDS = 20
WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Measure, its value in ordinary text at most, its value beyond doubt.
SEVERITY = {
    "symbols_per_word": (0.05, 0.5),
    "upper_case_share": (0.15, 0.5),
    "duplicate_line_share": (0.3, 0.8),
    "repeated_word_share": (0.1, 0.3),
    "word_length": (8.0, 14.0),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def covered_by_repeats(windows: Column) -> Column:
    """How many words lie in windows whose value occurs twice or more; window i starts at word i."""
    def of_sorted(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda x, i: F.coalesce(F.get(pairs, i - 1)["value"] == x["value"], F.lit(False))
                            | F.coalesce(F.get(pairs, i + 1)["value"] == x["value"], F.lit(False)))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, nothing, lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")))["words"]

    pairs = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(pairs, of_sorted))


def measures(documents: DataFrame) -> DataFrame:
    """Counts per document; words are runs of characters other than ASCII white space, a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        count = F.size(words)
        windows = F.transform(F.sequence(F.lit(1), count - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        return F.struct(
            count.cast("bigint").alias("n_words"), F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.when(count <= WINDOW, 0).otherwise(let(windows, covered_by_repeats)).cast("bigint").alias("n_repeat_words"))

    counted = documents.select(
        "doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("stratum"), let(words, of_words).alias("w"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("l"))
    return counted.select("doc_id", "stratum", "w.n_words", "w.word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"),
                          "w.n_repeat_words", F.col("l.n").alias("n_lines"), "n_upper")


def severity() -> Column:
    """The worst severity of the rules, from the columns of ``measures``."""
    words = F.greatest("n_words", F.lit(1))
    value = {
        "symbols_per_word": F.col("n_symbols") / words,
        "upper_case_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }
    scaled = [(value[name] - usual) / (extreme - usual) for name, (usual, extreme) in SEVERITY.items()]
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), *scaled))


def log_binomial_tail(count: Column, most: Column, rate: float) -> Column:
    """Natural logarithm of the chance of at most ``most`` hits in ``count`` draws at ``rate``."""
    first = count * log(1 - rate)
    odds = log(rate / (1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((count - i + 1) / i) + odds
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    return F.when(most == 0, first).otherwise(F.aggregate(F.sequence(F.lit(1).cast("bigint"), most), start, add)["total"])


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """``(stratum, cutoff)`` from good documents ``(stratum, severity)``: the strictest cutoff proven safe.

    A stratum without one has no row. A cutoff that rejects more than
    ``risk`` of the labelled documents can't pass, so its tail isn't summed.
    A stricter cutoff rejects no fewer documents, so none passes after one
    that failed, and the strictest that passes is the last before a failure.
    """
    tested = F.explode(F.array([F.lit(x) for x in CUTOFFS])).alias("cutoff")
    counts = labelled.select("stratum", "severity", tested).groupBy("stratum", "cutoff").agg(
        F.count(F.lit(1)).alias("good"), F.count_if(F.col("severity") >= F.col("cutoff")).alias("rejected"))
    strata = counts.agg(F.count_distinct("stratum").alias("strata"))
    tail = F.when(F.col("rejected") <= F.col("good") * risk, log_binomial_tail(F.col("good"), F.col("rejected"), risk))
    passed = counts.join(F.broadcast(strata)).where(tail <= F.log(F.lit(doubt) / F.col("strata")))
    return passed.groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of
    their words in repeated 8-word windows; they are never kept and take no
    part in choosing cutoffs. Of the others, ``kept`` are those below their
    language's cutoff. Labels for unknown documents or without a ``quality``
    are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stored(measures(documents).select("*", severity().alias("severity"), failed.alias("base_failed")), "measures")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    cutoffs = choose_cutoffs(judged.where(~F.col("base_failed")).join(good, F.col("doc_id") == F.col("_good"), "left_semi"))
    limited = judged.join(cutoffs.withColumnRenamed("stratum", "_stratum"), F.col("stratum") == F.col("_stratum"), "left")
    return limited.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          (~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("severity") < F.col("cutoff")))).alias("kept"),
                          "severity", "cutoff")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged."""
    rejected = judge(documents, labels).where(~F.col("kept")).select(F.col("doc_id").alias("_rejected"))
    return documents.join(rejected, documents["doc_id"] == rejected["_rejected"], "left_anti")
