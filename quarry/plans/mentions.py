"""Term-mention jobs over a folder holding the ``drugs``, ``trials``, ``articles`` and ``article_files`` tables.

Raw tables hold CSV fields as text; landed article files hold whole file
bodies. Each function reads what it needs, parses it with the readers in
``quarry.sources`` and applies the operators in ``quarry.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions import dates, text, values
from quarry.operators import corpus
from quarry.operators import matching as MT
from quarry.operators import mentions as M
from quarry.operators import words as W
from quarry.session import new_run_dir
from quarry.sources import article_files as AF
from quarry.sources import publications as P
from quarry.sources import sinks
from quarry.sources.tables import read_table, stored

THRESHOLD = 0.8
SCORE_FLOOR = 0.6
SWEEP = (0.8, 0.85, 0.9, 0.95, 1.0)


# Readers -------------------------------------------------------------------------------------

def read_drugs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary: ``atccode, drug`` as text ``id, name`` by position; empty fields null."""
    return P.drugs_from_fields(read_table(spark, tables_dir, "drugs"))


def read_trials_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical trials as publications; ``scientific_title`` becomes ``title``; dates day first."""
    return P.publications_from_fields(read_table(spark, tables_dir, "trials"), dayfirst=True)


def read_pubmed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows as publications; dates day first."""
    return P.publications_from_fields(read_table(spark, tables_dir, "articles"), dayfirst=True)


def _article_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_files")


def parsed_files(spark: SparkSession, tables_dir: str, only_json: bool = False, report: str | None = None) -> DataFrame:
    """Rows of the landed files, each read by its suffix and parsed once.

    ``report`` names a folder for the files that were refused or can't be read.
    """
    files = _article_files(spark, tables_dir)
    checked = AF.checked_files(AF.json_files(files) if only_json else files)
    if report:
        checked = stored(checked, "parsed-files")
        sinks.write_quarantine(AF.rejected_files(checked), report)
    return AF.article_rows(checked)


def read_pubmed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the landed ``.json`` files, month-first dates; invalid files are reported with a reason."""
    return parsed_files(spark, tables_dir, only_json=True, report=f"{new_run_dir(spark, 'pubmed-json')}/rejected")


def read_pubmed_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every landed file read by its suffix; refused and unreadable files are reported."""
    return parsed_files(spark, tables_dir, report=f"{new_run_dir(spark, 'pubmed-files')}/rejected")


def file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every readable landed file, without writing a report."""
    return parsed_files(spark, tables_dir)


def article_files_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that were refused or could not be read, with path and reason."""
    return AF.rejected_files(AF.checked_files(_article_files(spark, tables_dir)))


def trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials tagged ``CLINICAL_TRIAL``."""
    return P.tag(read_trials_csv(spark, tables_dir), schemas.CLINICAL_TRIAL)


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows tagged ``PUBMED``."""
    return P.tag(read_pubmed_csv(spark, tables_dir), schemas.PUBMED)


def file_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the landed files tagged ``PUBMED``."""
    return P.tag(file_rows(spark, tables_dir).drop("file_id"), schemas.PUBMED)


def read_multi_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All publications as one bag: trials, article rows and landed article files, tagged."""
    return union_all([trials(spark, tables_dir), articles(spark, tables_dir), file_articles(spark, tables_dir)])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; nothing merged or dropped."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows (dates day first) and landed-file articles (dates by file format) as one bag."""
    return read_pubmed_csv(spark, tables_dir).unionByName(file_rows(spark, tables_dir).drop("file_id"))


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials then articles, each with extra columns, narrowed to the four publication fields."""
    wide_trials = read_trials_csv(spark, tables_dir).withColumn("source", F.lit("trials"))
    wide_articles = read_pubmed_csv(spark, tables_dir).withColumn("extra", F.lit(1))
    return (schemas.conform(wide_trials, schemas.PUBLICATION)
            .unionByName(schemas.conform(wide_articles, schemas.PUBLICATION)))


# Column functions over the tables -------------------------------------------------------------

def normalize_dates(spark: SparkSession, tables_dir: str, dayfirst: bool = True) -> DataFrame:
    """Raw date text of trials then articles, with the timestamp each parses to."""
    formats = ("d MMMM yyyy", "d/M/yyyy" if dayfirst else "M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
    frames = []
    for name in ("trials", "articles"):
        raw = read_table(spark, tables_dir, name)
        frames.append(raw.select(F.lit(name).alias("source"), F.col("date").alias("raw"),
                                 dates.parse_dates(F.col("date"), formats).alias("parsed")))
    return union_all(frames)


def normalize_ids_and_nulls(spark: SparkSession, tables_dir: str,
                            markers: tuple[str, ...] = values.NULL_MARKERS) -> DataFrame:
    """Article fields with the empty string and missing-value markers made null; date left as text."""
    raw = read_table(spark, tables_dir, "articles")
    return raw.select(values.markers_to_null(F.col("id").cast("string"), markers).alias("id"),
                      values.markers_to_null(F.col("title"), markers).alias("title"),
                      F.col("date").alias("date"),
                      values.markers_to_null(F.col("journal"), markers).alias("journal"))


def title_word_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article title as its array of whitespace-separated words."""
    return read_table(spark, tables_dir, "articles").select("id", text.words(F.col("title")).alias("words"))


def uppercase_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trial title upper-cased with full Unicode case mapping."""
    raw = read_table(spark, tables_dir, "trials")
    return raw.select(F.col("id"), text.upper(F.col("scientific_title")).alias("upper"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article title without its ASCII punctuation."""
    return read_table(spark, tables_dir, "articles").select("id", text.strip_punctuation(F.col("title")).alias("stripped"))


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article dates rendered as ISO text with milliseconds and as a plain label."""
    return read_pubmed_csv(spark, tables_dir).select(
        "id", "date", dates.iso_millis(F.col("date")).alias("iso"), dates.label(F.col("date")).alias("label"))


# Words and exact matching ----------------------------------------------------------------------

def _csv_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials(spark, tables_dir).unionByName(articles(spark, tables_dir))


def split_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One upper-cased row per title word of trials and article rows, punctuation kept."""
    return W.split_title_words(W.in_small_parts(_csv_publications(spark, tables_dir)), clean=False)


def split_title_words_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`split_title_words` with ASCII punctuation deleted before splitting."""
    return W.split_title_words(W.in_small_parts(_csv_publications(spark, tables_dir)), clean=True)


def key_drugs_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows keyed by their unmodified name."""
    return W.key_drugs_by_name(read_drugs_csv(spark, tables_dir))


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct upper-cased title words per source, with occurrences and publications."""
    return W.title_vocabulary(_csv_publications(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: word occurrences and the estimated distinct word count."""
    return W.approx_vocabulary_size(W.split_title_words(_csv_publications(spark, tables_dir)))


def exact_trial_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows linked to trials whose cleaned title words equal the name."""
    return M.exact_mentions(read_drugs_csv(spark, tables_dir), trials(spark, tables_dir))


def exact_pubmed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows linked to article rows whose cleaned title words equal the name."""
    return M.exact_mentions(read_drugs_csv(spark, tables_dir), articles(spark, tables_dir))


def project_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact article matches (word and dictionary row pairs) projected to mention rows tagged ``PUBMED``."""
    drugs = read_drugs_csv(spark, tables_dir).where(F.col("name").isNotNull())
    words = W.split_title_words(read_pubmed_csv(spark, tables_dir), clean=True)
    pairs = words.join(drugs.select(F.col("id").alias("drug_id"), F.col("name").alias("drug_name")),
                       F.col("word") == F.col("drug_name"))
    return M.project_mentions(pairs, schemas.PUBMED)


def union_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trial mentions and exact article mentions as one table."""
    return exact_trial_mentions(spark, tables_dir).unionByName(exact_pubmed_mentions(spark, tables_dir))


def exact_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mentions over trials, article rows and landed article files, in one join."""
    return M.exact_mentions(read_drugs_csv(spark, tables_dir), read_multi_path(spark, tables_dir))


def mention_counts_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and publication type: mentions, distinct publications and journals."""
    return M.mention_counts_by_drug(exact_mentions(spark, tables_dir))


def journal_distinct_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal: distinct terms mentioned, mentions and dense rank."""
    return M.journal_distinct_drugs(exact_mentions(spark, tables_dir))


def drug_mention_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and publication type: first and last publication dates."""
    return M.drug_mention_dates(exact_mentions(spark, tables_dir))


def mention_first_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: journal and publication of its earliest dated mention."""
    return M.mention_first_journal(exact_mentions(spark, tables_dir))


def drug_comentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of terms named in one title, with how many publications name both and each."""
    return M.drug_comentions(exact_mentions(spark, tables_dir))


def phrase_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in a title where the words of a name stand side by side, whatever their case and punctuation."""
    return M.phrase_mentions(read_drugs_csv(spark, tables_dir), read_multi_path(spark, tables_dir))


def corpus_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents of each source of the text corpus write about each term, and how often.

    The corpus is ``documents`` and ``reports``. The single mentions are written to a new folder under the shared folder.
    """
    texts = union_all([read_table(spark, tables_dir, name).select(F.lit(name).alias("corpus"), "doc_id", "source", "text") for name in ("documents", "reports")])
    path = f"{new_run_dir(spark, 'corpus-mentions')}/mentions"
    corpus.write_corpus_mentions(read_drugs_csv(spark, tables_dir), texts, path)
    return corpus.count_by_source(spark.read.schema(corpus.MENTIONS).parquet(path))


def unmatchable_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows whose name can never equal a cleaned upper-cased title word, with the reason."""
    name = F.col("name")
    reason = (F.when(name.isNull(), F.lit("null"))
              .when(name == F.lit(""), F.lit("empty"))
              .when(text.has_whitespace(name), F.lit("whitespace"))
              .when(name != F.upper(name), F.lit("lower_case"))
              .when(text.has_punctuation(name), F.lit("punctuation")))
    return (read_drugs_csv(spark, tables_dir).select("id", "name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Fuzzy matching -----------------------------------------------------------------------------

def _fuzzy(spark: SparkSession, tables_dir: str, publications: DataFrame, threshold: float) -> DataFrame:
    return M.fuzzy_mentions(read_drugs_csv(spark, tables_dir), publications, threshold)


def fuzzy_trial_mentions(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Dictionary rows linked to trial title words scoring at least ``threshold`` against the name."""
    return _fuzzy(spark, tables_dir, trials(spark, tables_dir), threshold)


def fuzzy_pubmed_mentions(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Dictionary rows linked to article-row title words scoring at least ``threshold``."""
    return _fuzzy(spark, tables_dir, articles(spark, tables_dir), threshold)


def fuzzy_mentions(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Fuzzy mentions over trials, article rows and landed article files, in one join."""
    return _fuzzy(spark, tables_dir, read_multi_path(spark, tables_dir), threshold)


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_drugs_csv(spark, tables_dir).where(F.col("name").isNotNull()).select("name").distinct()


def score_word_pairs(spark: SparkSession, tables_dir: str, floor: float = SCORE_FLOOR) -> DataFrame:
    """Distinct dictionary names and article title words with their similarity, where it reaches ``floor``."""
    vocabulary = W.split_title_words(articles(spark, tables_dir)).select("word").distinct()
    return MT.score_pairs(_names(spark, tables_dir), vocabulary, floor)


def filter_similarity(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """The scored name and word pairs at or above ``threshold`` (inclusive)."""
    vocabulary = W.split_title_words(articles(spark, tables_dir)).select("word").distinct()
    return MT.score_pairs(_names(spark, tables_dir), vocabulary, threshold)


def _weighted_pairs(spark: SparkSession, tables_dir: str, threshold: float) -> DataFrame:
    """Passing pairs over trials and article rows, weighted by word occurrences times dictionary rows."""
    words = W.split_title_words(_csv_publications(spark, tables_dir)).select("word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    pairs = MT.score_pairs(_names(spark, tables_dir), counts.select("word"), threshold)
    rows = (read_drugs_csv(spark, tables_dir).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("name_rows")))
    return (pairs.join(counts, "word").join(rows, "name")
            .select(F.col("name").alias("drug_name"), "word", "score",
                    (F.col("word_count") * F.col("name_rows")).alias("occurrences")))


def fuzzy_only_mentions(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs fuzzy matching links but exact matching would not: the word differs from the name."""
    return (_weighted_pairs(spark, tables_dir, threshold).where(F.col("word") != F.col("drug_name"))
            .select("drug_name", "word", "score", "occurrences"))


def fuzzy_threshold_sweep(spark: SparkSession, tables_dir: str,
                          thresholds: tuple[float, ...] = SWEEP) -> DataFrame:
    """Mentions and distinct pairs at each threshold, from one scoring pass at the lowest.

    Each threshold is a conditional sum in a single aggregation, then the
    one-row result is unpivoted; no join with the threshold list is needed.
    """
    pairs = _weighted_pairs(spark, tables_dir, min(thresholds))
    aggregates = []
    for i, t in enumerate(thresholds):
        passes = F.col("score") >= F.lit(float(t))
        aggregates += [F.coalesce(F.sum(F.when(passes, F.col("occurrences"))), F.lit(0)).alias(f"m{i}"),
                       F.count(F.when(passes, F.lit(1))).alias(f"p{i}")]
    stacked = ", ".join(f"CAST({float(t)!r} AS DOUBLE), m{i}, p{i}" for i, t in enumerate(thresholds))
    return (pairs.agg(*aggregates)
            .selectExpr(f"stack({len(thresholds)}, {stacked}) AS (threshold, mentions, pairs)")
            .select("threshold", F.col("mentions").cast("bigint"), F.col("pairs").cast("bigint")))


# File-to-file jobs ---------------------------------------------------------------------------

def link_and_write(drugs: DataFrame, publications: DataFrame, output_dir: str, exact: bool, threshold: float) -> DataFrame:
    """Link terms to tagged publications, write ``output_dir/mentions`` as JSON Lines and read it back."""
    found = M.exact_mentions(drugs, publications) if exact else M.fuzzy_mentions(drugs, publications, threshold)
    sinks.write_mentions_jsonl(found, f"{output_dir}/mentions")
    return sinks.read_mentions_jsonl(drugs.sparkSession, f"{output_dir}/mentions")


def mentions_job(spark: SparkSession, tables_dir: str, output_dir: str, exact: bool = False,
                 threshold: float = THRESHOLD) -> DataFrame:
    """Read every source, quarantine unreadable article files, link terms, write JSON Lines.

    Writes ``output_dir/quarantine`` (Parquet: file_id, path, reason) and
    ``output_dir/mentions`` (JSON Lines), and returns the mentions read back.
    """
    landed = parsed_files(spark, tables_dir, report=f"{output_dir}/quarantine")
    publications = union_all([trials(spark, tables_dir), articles(spark, tables_dir), P.tag(landed, schemas.PUBMED)])
    return link_and_write(read_drugs_csv(spark, tables_dir), publications, output_dir, exact, threshold)


def read_article_paths(spark: SparkSession, paths: Sequence[str], report: str) -> DataFrame:
    """Publications of the article files at ``paths``, CSV or JSON by suffix.

    Files that are refused or can't be read whole give no rows; ``report``
    gets them with path and reason.
    """
    checked = stored(AF.checked_files(AF.read_files(spark, paths)), "parsed-files")
    sinks.write_quarantine(AF.rejected_files(checked), report)
    return AF.article_rows(checked).drop("file_id")


def mentions_from_paths(spark: SparkSession, drugs: Sequence[str], trials: Sequence[str], articles: Sequence[str], output_dir: str,
                        threshold: float = THRESHOLD, exact: bool = False) -> DataFrame:
    """From lists of files to mentions: CSV dictionaries and trials, CSV or JSON articles.

    Writes what :func:`mentions_job` writes and returns the mentions read back.
    """
    publications = P.tag(P.read_trials_csv(spark, trials), schemas.CLINICAL_TRIAL).unionByName(
        P.tag(read_article_paths(spark, articles, f"{output_dir}/quarantine"), schemas.PUBMED))
    return link_and_write(P.read_drugs_csv(spark, drugs), publications, output_dir, exact, threshold)


def fuzzy_mentions_job(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Fuzzy mentions of every source written as JSON Lines to a new folder under the shared folder."""
    return mentions_job(spark, tables_dir, new_run_dir(spark, "fuzzy-mentions"), exact=False, threshold=threshold)


def exact_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mentions of every source written as JSON Lines to a new folder under the shared folder."""
    return mentions_job(spark, tables_dir, new_run_dir(spark, "exact-mentions"), exact=True)


def write_mentions_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact article mentions written as JSON Lines, then read back."""
    path = f"{new_run_dir(spark, 'mentions-jsonl')}/mentions"
    sinks.write_mentions_jsonl(exact_pubmed_mentions(spark, tables_dir), path)
    return sinks.read_mentions_jsonl(spark, path)


def article_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files read by suffix; unreadable and refused files written to a quarantine."""
    return parsed_files(spark, tables_dir, report=f"{new_run_dir(spark, 'article-files')}/quarantine")


# Reference SQL (DuckDB dialect, over the raw tables registered as views
# ``drugs``, ``trials`` and ``articles``), stating what each query returns.
# DuckDB upper-cases one character at a time, so the two characters of the
# titles whose upper case is longer (ß, ﬁ) are expanded before upper().

_SQL_MONTHS = "|".join(dates.MONTH_NAMES)
_SQL_WORD = r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_SQL_PUNCT = r"[!-/:-@\[-`{-~]"


def _sql_day_first(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}} ({_SQL_MONTHS}) [0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d %B %Y') "
            f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d/%m/%Y') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d') END")


READ_DRUGS_SQL = "SELECT NULLIF(atccode, '') AS id, NULLIF(drug, '') AS name FROM drugs"

READ_TRIALS_SQL = f"""
SELECT NULLIF(id, '') AS id, NULLIF(scientific_title, '') AS title,
       {_sql_day_first('date')} AS date, NULLIF(journal, '') AS journal
FROM trials
"""

READ_PUBMED_SQL = f"""
SELECT NULLIF(id, '') AS id, NULLIF(title, '') AS title,
       {_sql_day_first('date')} AS date, NULLIF(journal, '') AS journal
FROM articles
"""


def _sql_exact(publications_sql: str, tag: str) -> str:
    return f"""
WITH pubs AS ({publications_sql}),
     words AS (SELECT pubs.*, unnest(regexp_extract_all(
                   regexp_replace(coalesce(title, ''), '{_SQL_PUNCT}', '', 'g'), '{_SQL_WORD}')) AS w
               FROM pubs),
     terms AS ({READ_DRUGS_SQL})
SELECT terms.id AS drug_id, terms.name AS drug_name, '{tag}' AS publication_type,
       words.id AS publication_id, words.title AS publication_title,
       words.date AS publication_date, words.journal AS publication_journal
FROM words JOIN terms ON upper(replace(replace(words.w, 'ß', 'ss'), 'ﬁ', 'fi')) = terms.name
"""


EXACT_TRIAL_MENTIONS_SQL = _sql_exact(READ_TRIALS_SQL, schemas.CLINICAL_TRIAL)
EXACT_PUBMED_MENTIONS_SQL = _sql_exact(READ_PUBMED_SQL, schemas.PUBMED)
UNION_MENTIONS_SQL = f"SELECT * FROM ({EXACT_TRIAL_MENTIONS_SQL}) UNION ALL SELECT * FROM ({EXACT_PUBMED_MENTIONS_SQL})"

UNMATCHABLE_DRUG_NAMES_SQL = f"""
SELECT id, name, CASE
    WHEN name IS NULL THEN 'null'
    WHEN name = '' THEN 'empty'
    WHEN regexp_matches(name, '[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]') THEN 'whitespace'
    WHEN name <> upper(replace(name, 'ß', 'ss')) THEN 'lower_case'
    WHEN regexp_matches(name, '{_SQL_PUNCT}') THEN 'punctuation' END AS reason
FROM ({READ_DRUGS_SQL})
WHERE name IS NULL OR name = '' OR regexp_matches(name, '[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]')
   OR name <> upper(replace(name, 'ß', 'ss')) OR regexp_matches(name, '{_SQL_PUNCT}')
"""
