"""Landed article files: one row per file, its whole body in a column.

A file is read by its suffix, case-sensitive: ``.json`` bodies hold one JSON
array of article objects (dates month first); ``.csv`` bodies hold a header
line and quoted CSV records (dates day first). Any other suffix is refused.
A body that does not parse completely contributes no rows at all, and the
file is reported with a reason instead.

Parsing is built-in Spark expressions evaluated per file: ``from_json`` for
JSON, and regular expressions for CSV records and fields. There is no shuffle;
each file is one row, so the work spreads over however many files land.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_dates, publication_formats
from quarry.functions.values import empty_to_null

JSON_SUFFIX = ".json"
CSV_SUFFIX = ".csv"

JSON_ARTICLES = "array<struct<id:string,title:string,date:string,journal:string>>"
# Reject what strict JSON rejects; Spark's reader is lenient on these by default.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}

# One CSV record, ended by LF or CRLF: runs of unquoted characters and quoted fields, where a quoted
# field may hold doubled quotes and newlines. Possessive quantifiers keep the
# regular-expression engine from backtracking on long bodies.
CSV_RECORD = r'(?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+")++'
# One field of a record, starting at the record's start or after a comma: quoted, or a
# run without commas or quotes. The look-behind keeps an empty first field from
# swallowing the comma after it.
CSV_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,"]*+)'
CSV_FIELD_COUNT = 4

REASON_SUFFIX = "refused suffix: only .json and .csv are read"
REASON_CONTENT = "no content: missing, hidden by its name, or not UTF-8"
REASON_JSON = "invalid JSON: not one array of article objects"
REASON_CSV = "invalid CSV: unbalanced quotes or a record without 4 fields"


def _unquote(field: Column) -> Column:
    quoted = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return empty_to_null(F.when(field.startswith('"'), quoted).otherwise(field))


def checked_files(files: DataFrame) -> DataFrame:
    """``(file_id, path, is_json, reason, record)``: a row for each record of a file, or one that says why it has none.

    Records leave their file here: where the result is stored, Spark reads
    thousands of rows at once, and so many whole files would not fit in memory.
    A file without records that is no error has one row without either.

    Each parse step is its own projection, so the optimizer keeps every
    expensive expression (``from_json``, the record split) evaluated once.
    """
    path, body = F.col("path"), F.col("body")
    is_json, is_csv = F.col("is_json"), F.col("is_csv")
    staged = files.select(
        F.col("file_id").cast("bigint").alias("file_id"), path,
        path.endswith(JSON_SUFFIX).alias("is_json"), path.endswith(CSV_SUFFIX).alias("is_csv"), body, body.isNull().alias("empty"),
    ).select(
        "file_id", "path", "is_json", "is_csv", "empty",
        F.when(is_json, F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), f"struct<a:{JSON_ARTICLES}>", JSON_OPTIONS)["a"]).alias("json"),
        F.when(is_json, F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", JSON_OPTIONS)).alias("json_values"),
        F.when(is_csv, F.regexp_extract_all(body, F.lit(CSV_RECORD), 0)).alias("lines"),
        F.when(is_csv, F.regexp_replace(body, CSV_RECORD, "").rlike(r"^[\r\n]*\z")).alias("csv_covered"),
    ).select(
        "file_id", "path", "is_json", "is_csv", "empty", "json", "json_values", "lines", "csv_covered",
        F.transform("lines", lambda line: F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)).alias("fields"),
    )
    # A parser may stop at the end of the first value. The body stands within an
    # object and within an array, and both must end where they should.
    json_ok = ((F.size("json_values") == 1) & F.col("json").isNotNull()
               & ~F.exists("json", lambda e: e.isNull()))
    csv_ok = (F.col("csv_covered") & (F.size("lines") > 0)
              & F.forall(F.arrays_zip(F.col("lines").alias("line"), F.col("fields").alias("fields")),
                         lambda z: (F.size(z["fields"]) == CSV_FIELD_COUNT)
                         & (F.concat_ws(",", z["fields"]) == z["line"])))
    csv_rows = F.transform(
        F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0))),
        lambda f: F.struct(_unquote(f[0]).alias("id"), _unquote(f[1]).alias("title"),
                           _unquote(f[2]).alias("date"), _unquote(f[3]).alias("journal")))
    return staged.select(
        "file_id", "path", "is_json",
        F.when(is_json & json_ok, F.col("json")).when(is_csv & csv_ok, csv_rows).alias("records"),
        F.when(~(is_json | is_csv), F.lit(REASON_SUFFIX))
        .when(F.col("empty"), F.lit(REASON_CONTENT))
        .when(is_json & ~F.coalesce(json_ok, F.lit(False)), F.lit(REASON_JSON))
        .when(is_csv & ~F.coalesce(csv_ok, F.lit(False)), F.lit(REASON_CSV)).alias("reason"),
    ).select("file_id", "path", "is_json", "reason", F.explode_outer("records").alias("record"))


def article_rows(checked: DataFrame, key: str = "file_id") -> DataFrame:
    """``(file_id, id, title, date, journal)``: one row per record of each readable file, repeats kept.

    With ``key="path"``, rows carry their file's path in place of its id.
    """
    record = F.col("record")
    return (checked.where(record.isNotNull())
            .select(
                key,
                record["id"].alias("id"),
                record["title"].alias("title"),
                F.when(F.col("is_json"), parse_dates(record["date"], publication_formats(False)))
                .otherwise(parse_dates(record["date"], publication_formats(True))).alias("date"),
                record["journal"].alias("journal"),
            ))


def rejected_files(checked: DataFrame) -> DataFrame:
    """``(file_id, path, reason)`` of the files without rows."""
    return checked.where(F.col("reason").isNotNull()).select("file_id", "path", "reason")


def json_files(files: DataFrame) -> DataFrame:
    """Only the ``.json`` files."""
    return files.where(F.col("path").endswith(JSON_SUFFIX))


#: Scheme and host of a path, and the slashes after them.
ROOT = r"^(?:[A-Za-z][\w+.-]*:(?://[^/]*)?)?/+"


def with_bodies(found: DataFrame) -> DataFrame:
    """``(path, body)`` of binary files; the body of one that isn't UTF-8 is null."""
    text = F.col("content").cast("string")
    return found.select("path", F.when(F.is_valid_utf8(text), text).alias("body"))


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The files at ``paths`` as landed files ``(file_id, path, body)``; a path given twice comes twice.

    Paths are absolute and name one file each, whatever characters they hold.
    ``file_id`` is the path's place in the list. A file that is missing or no
    UTF-8 has a null body, which no reader accepts; so has one whose name
    begins with ``_`` or ``.``, as Spark takes these for files in progress.
    """
    by_root: dict[str, list[str]] = {}
    for path in sorted(set(paths)):
        if root := re.match(ROOT, path):
            # Characters with a meaning in patterns match any character here; the join keeps the named files alone.
            by_root.setdefault(root[0].rstrip("/"), []).append(re.sub(r"[\[\]{}*?\\,^]", "?", path[root.end():]))
    bodies = spark.createDataFrame([], "_root string, _name string, body string")
    for root, names in by_root.items():
        try:  # as one pattern, since a missing file is an error in a list of paths
            found = spark.read.format("binaryFile").option("ignoreMissingFiles", True).load(f"{root}/{{{','.join(names)}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        bodies = bodies.unionAll(with_bodies(found).select(F.lit(root), plain_name("path"), "body"))
    listed = spark.createDataFrame([(i, path, (re.match(ROOT, path) or [""])[0].rstrip("/")) for i, path in enumerate(paths)],
                                   "file_id bigint, path string, root string")
    return listed.join(bodies, (F.col("root") == F.col("_root")) & (plain_name("path") == F.col("_name")), "left").select("file_id", "path", "body")


def plain_name(path: str) -> Column:
    """A path without scheme and host, which Spark adds, and without doubled slashes."""
    return F.regexp_replace(F.regexp_replace(path, ROOT, "/"), "/+", "/")


def matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    """All files that a folder or pattern names, as landed files ``(file_id, path, body)`` without an id.

    The list of files stays with Spark, however many there are. A pattern
    that no file matches is an error.
    """
    return with_bodies(spark.read.format("binaryFile").load(pattern)).select(F.lit(None).cast("bigint").alias("file_id"), "path", "body")
