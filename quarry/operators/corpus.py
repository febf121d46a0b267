"""Dictionary terms in long texts: one automaton finds all names in a single pass over each text.

A name occurs where all its words stand next to each other, in its order, with
ASCII punctuation deleted and upper-cased on both sides, as in
:func:`quarry.operators.mentions.phrase_mentions`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_upper_words
from quarry.sources.tables import stored

#: Names in one automaton, about 1 kB each on every worker. A larger dictionary is looked up in parts, one pass over the texts each.
NAMES_AT_ONCE = 100_000

MENTIONS = "corpus string, doc_id bigint, source string, drug_name string, place bigint, is_first boolean"


def find_names(texts: DataFrame, phrases: list[tuple[str, str]]) -> DataFrame:
    """Mentions of ``phrases`` (name, its words) in ``(corpus, doc_id, source, words)``, in the columns MENTIONS."""
    names = defaultdict(list)
    for name, words in phrases:
        names[f" {words} "].append(name)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for words, same in names.items():
            automaton.add_word(words, (len(words), same))
        automaton.make_automaton()
        for batch in batches:
            rows, found, places, first = [], [], [], []
            for row, text in enumerate(batch.column("words").to_pylist()):
                seen = set()
                for end, (length, same) in automaton.iter(f" {text} "):
                    for name in same:
                        rows.append(row)
                        found.append(name)
                        places.append(end - length + 1)
                        first.append(name not in seen)
                        seen.add(name)
            kept = batch.select(["corpus", "doc_id", "source"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.string()), pa.array(places, pa.int64()), pa.array(first, pa.bool_())],
                                             names=["corpus", "doc_id", "source", "drug_name", "place", "is_first"])

    return texts.mapInArrow(find, MENTIONS) if names else texts.sparkSession.createDataFrame([], MENTIONS)


def write_corpus_mentions(drugs: DataFrame, texts: DataFrame, path: str, names_at_once: int = NAMES_AT_ONCE) -> None:
    """Every place where a distinct name stands in ``texts`` (corpus, doc_id, source, text), written to ``path`` as Parquet.

    ``place`` counts characters of the cleaned text; ``is_first`` marks a name's
    first place in a document. Null and blank texts, and names without words, give nothing.
    """
    phrases = stored(drugs.select("name", F.array_join(clean_upper_words(F.col("name")), " ").alias("words")).where("words <> ''").distinct(), "names")
    cleaned = texts.select("corpus", "doc_id", "source", F.array_join(clean_upper_words(F.col("text")), " ").alias("words")).where("words <> ''")
    parts = max(1, -(-phrases.count() // names_at_once))
    for part in range(parts):
        some = phrases.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == part).collect()
        find_names(cleaned, [tuple(row) for row in some]).write.mode("append").parquet(path)


def count_by_source(mentions: DataFrame) -> DataFrame:
    """``(source, drug_name, documents, mentions)``: how many documents of each source hold a name, and how often."""
    return mentions.groupBy("source", "drug_name").agg(F.count_if("is_first").alias("documents"), F.count(F.lit(1)).alias("mentions"))
