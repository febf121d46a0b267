"""Readers: raw field tables, landed article files, and the sinks' round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.operators.stored_articles import load_folders, read_articles
from quarry.plans import mentions as PM
from quarry.sources import article_files as AF
from quarry.sources import publications as P
from quarry.sources import sales as src
from quarry.sources import sinks
from tests.conftest import multiset

FILES = "file_id bigint, path string, body string, landed_at timestamp_ntz"
LANDED = dt.datetime(2024, 1, 1)


def files_frame(spark, bodies):
    return spark.createDataFrame([(i, path, body, LANDED) for i, (path, body) in enumerate(bodies)], FILES)


def read_landed(files):
    """Rows and rejected files of landed files."""
    checked = AF.checked_files(files)
    return AF.article_rows(checked), AF.rejected_files(checked)


def test_trials_bind_by_position_and_null_empty_fields(spark):
    raw = spark.createDataFrame(
        [("NCT00000001", "Foo Bar", "1 January 2020", "J"), ("", "  ", "01/03/2020", ""),
         ("NCT1", "Caf\\xc3\\x28 ™ ô", None, None)],
        "id string, scientific_title string, date string, journal string")
    got = P.publications_from_fields(raw).collect()
    assert got[0].title == "Foo Bar" and got[0].date == dt.datetime(2020, 1, 1)
    assert got[1].id is None and got[1].journal is None and got[1].title == "  "
    assert got[1].date == dt.datetime(2020, 3, 1)
    assert got[2].title == "Caf\\xc3\\x28 ™ ô"


def test_drugs_keep_text_ids(spark):
    raw = spark.createDataFrame([("ABC", "FOO"), ("7100231", " x sodium "), ("", None)], "atccode string, drug string")
    assert [tuple(r) for r in P.drugs_from_fields(raw).collect()] == [
        ("ABC", "FOO"), ("7100231", " x sodium "), (None, None)]


def test_json_files(spark):
    bodies = [
        ("a/1.json", '[\n {"id": 9, "title": "caf\\u00e9 Foo", "date": "01/03/2020", "journal": ""},\n'
                     ' {"id": "", "title": "B", "date": "", "journal": "J"}, {"title": "C"}]'),
        ("a/2.json", '[{"id": 1, "title": "x"},]'),  # trailing comma: invalid
        ("a/3.json", '[{"id": 1, "title": "x"}'),  # truncated: invalid
        ("a/4.JSON", '[{"id": 1, "title": "x"}]'),  # suffix case counts: refused
        ("a/5.txt", "hello"),
        ("a/6.json", "[]"),
    ]
    rows, rejected = read_landed(files_frame(spark, bodies))
    got = [tuple(r) for r in rows.orderBy("file_id", "title").collect()]
    assert got == [(0, "", "B", None, "J"), (0, None, "C", None, None),
                   (0, "9", "café Foo", dt.datetime(2020, 1, 3), "")]
    reasons = {r.file_id: r.reason for r in rejected.collect()}
    assert set(reasons) == {1, 2, 3, 4}
    assert reasons[1] == AF.REASON_JSON and reasons[3] == AF.REASON_SUFFIX


def test_csv_files(spark):
    good = 'id,title,date,journal\n1,"Quoted, with ""quotes""\nand a newline",01/03/2020,J\n,Plain,,\n2,x,2020-01-02,K'
    bad_count = "id,title,date,journal\n1,a,b\n"
    bad_quote = 'id,title,date,journal\n1,"unterminated,01/01/2020,J'
    rows, rejected = read_landed(files_frame(spark, [("f.csv", good), ("g.csv", bad_count),
                                                              ("h.csv", bad_quote)]))
    got = [tuple(r) for r in rows.orderBy("title").collect()]
    assert got == [(0, None, "Plain", None, None),
                   (0, "1", 'Quoted, with "quotes"\nand a newline', dt.datetime(2020, 3, 1), "J"),
                   (0, "2", "x", dt.datetime(2020, 1, 2), "K")]
    assert sorted(r.file_id for r in rejected.collect()) == [1, 2]


def test_no_stored_row_holds_a_whole_file(spark):
    body = json.dumps([{"id": str(i), "title": "t", "date": "", "journal": "j"} for i in range(50)])
    checked = AF.checked_files(files_frame(spark, [("a.json", body), ("empty.json", "[]"), ("b.json", "[")]))
    assert checked.count() == 52
    assert not [field.name for field in checked.schema if field.dataType.typeName() == "array"]
    assert AF.article_rows(checked).count() == 50
    assert AF.rejected_files(checked).count() == 1


def test_a_body_is_one_json_array_and_nothing_else(spark):
    record = '[{"id": 1, "title": "x"}]'
    whole = [record, f"\n  {record}\r\n", "[]"]
    # Deliberately corrupted bodies, made up for this test.
    broken = [f"{record} garbage", record * 2, f"{record}, []", f'{record}, "b": 1', '{"id": 1}', "null", "", "[1]", "[null]"]
    rows, rejected = read_landed(files_frame(spark, [(f"{i}.json", body) for i, body in enumerate(whole + broken)]))
    assert sorted(r.file_id for r in rows.collect()) == [0, 1]
    assert sorted(r.file_id for r in rejected.collect()) == list(range(len(whole), len(whole + broken)))


def test_csv_lines_may_end_in_carriage_returns(spark):
    body = 'id,title,date,journal\r\n1,"a\r\nb",01/03/2020,J\r\n2,c,,"K"\r\n'
    rows, rejected = read_landed(files_frame(spark, [("f.csv", body)]))
    assert [tuple(r)[1:] for r in rows.orderBy("id").collect()] == [
        ("1", "a\r\nb", dt.datetime(2020, 3, 1), "J"), ("2", "c", None, "K")]
    assert rejected.count() == 0


def test_job_from_lists_of_files(spark, tmp_path):
    def put(name, text):
        path = tmp_path / name
        path.write_text(text, encoding="utf-8")
        return str(path)

    header = "id,title,date,journal\n"
    drugs = [put("d1.csv", "atccode,drug\nQ1,ZORVANE\n"), put("d2.csv", "atccode,drug\nQ2,MELQUITOL\n")]
    trials = [put("t.csv", header + "NCT7,A trial of zorvane,1 May 2021,\n")]
    articles = [put("a b+c.json", '[{"id": 5, "title": "Melquitoll daily", "date": "02/03/2021", "journal": "J"}]'),
                put("a.csv", header + "6,Nothing here,,\n"), put("a.txt", "x"), put("bad.json", "[")]
    found = PM.mentions_from_paths(spark, drugs, trials, [*articles, articles[0]], str(tmp_path / "out"))
    melquitol = ("Q2", "MELQUITOL", "PUBMED", "5", "Melquitoll daily", dt.datetime(2021, 2, 3), "J")
    assert multiset(found) == sorted([melquitol, melquitol, (
        "Q1", "ZORVANE", "CLINICAL_TRIAL", "NCT7", "A trial of zorvane", dt.datetime(2021, 5, 1), None)], key=repr)
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert {(r.path, r.reason) for r in rejected.collect()} == {(articles[2], AF.REASON_SUFFIX), (articles[3], AF.REASON_JSON)}


def test_any_list_of_article_paths(spark, tmp_path):
    (tmp_path / "o p").mkdir()
    names = ["b[1].csv", "e{x}.csv", "d%41.csv", "a,b.csv", "q?.csv", "s*.csv", "a b+c.csv", "back\\s.csv", "o p/é^.csv"]
    for name in [*names, "dA.csv", "sx.csv", "_c.csv"]:
        (tmp_path / name).write_text(f"id,title,date,journal\n,{name.replace(',', ';')},,\n", encoding="utf-8")
    (tmp_path / "latin.csv").write_bytes(b"id,title,date,journal\n1,caf\xe9,,\n")
    without_content = [str(tmp_path / name) for name in ("missing.csv", "_c.csv", "latin.csv", "no/folder.json")]
    paths = [*(str(tmp_path / name) for name in names), f"file://{tmp_path}/{names[0]}", *without_content, "relative.csv"]
    report = str(tmp_path / "report")
    found = PM.read_article_paths(spark, paths, report)
    assert sorted(row.title for row in found.collect()) == sorted(name.replace(",", ";") for name in [*names, names[0]])
    assert {tuple(row) for row in spark.read.parquet(report).select("path", "reason").collect()} == {
        (path, AF.REASON_CONTENT) for path in [*without_content, "relative.csv"]}
    assert PM.read_article_paths(spark, without_content[:1], report + "2").count() == 0
    assert PM.read_article_paths(spark, [], report + "3").count() == 0


def test_a_folder_delivered_anew_replaces_its_rows_alone(spark, tmp_path):
    table = str(tmp_path / "table")

    def put(name, *ids):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps([{"id": i, "title": "t"} for i in ids]))

    def rows():
        return sorted((r.folder, r.file, r.id) for r in read_articles(spark, table).collect())

    put("in/2023/1.json", 1, 1)
    put("in/2024/2.json", 2)
    put("in/2024/3.JSON", 3)
    rejected = load_folders(spark, f"{tmp_path}/in/*/*", table)
    assert [(r.path.rsplit("/", 1)[1], r.reason) for r in rejected.collect()] == [("3.JSON", AF.REASON_SUFFIX)]
    assert rows() == [("2023", "1.json", "1"), ("2023", "1.json", "1"), ("2024", "2.json", "2")]
    put("again/2024/3.json", 3)
    for _ in range(2):  # a second reload changes nothing
        load_folders(spark, f"{tmp_path}/again/2024", table)
        assert rows() == [("2023", "1.json", "1"), ("2023", "1.json", "1"), ("2024", "3.json", "3")]
    put("empty/2023/1.json")
    load_folders(spark, f"{tmp_path}/empty/2023/*.json", table)
    assert rows() == [("2024", "3.json", "3")]
    with pytest.raises(AnalysisException):
        load_folders(spark, f"{tmp_path}/in/2025/*", table)
    assert rows() == [("2024", "3.json", "3")]


def test_canonical_sales_csv_binds_by_header_name(spark, tmp_path):
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text("date,product_id,order_id,client_id,product_quantity,product_price,note\n2021-05-01 10:00:00,3,1,2,5,4.50,x\n")
    second.write_text("order_id,client_id,product_id,product_price,product_quantity,date\n1,2,3,4.50,5,2021-05-01 10:00:00\n")
    rows = src.read_transactions_csv(spark, [str(first), str(second)]).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, decimal_of("4.50"), 5, dt.datetime(2021, 5, 1, 10))] * 2


def brute_force_files(pdf):
    """Reads landed bodies with Python's csv and json modules: the expected result of the Spark parser."""
    rows, bad = [], []
    for _, f in pdf.iterrows():
        if f.path.endswith(".json"):
            try:
                arr = json.loads(f.body)
                if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
                    raise ValueError
            except ValueError:
                bad.append(f.file_id)
                continue
            rows += [(f.file_id, None if e.get("id") is None else str(e["id"]), e.get("title"), e.get("journal"))
                     for e in arr]
        elif f.path.endswith(".csv"):
            records = [r for r in csv.reader(io.StringIO(f.body)) if r]
            if any(len(r) != 4 for r in records):
                bad.append(f.file_id)
                continue
            rows += [(f.file_id, *[v if v != "" else None for v in (r[0], r[1], r[3])]) for r in records[1:]]
        else:
            bad.append(f.file_id)
    return sorted(rows, key=repr), sorted(bad)


def test_landed_files_match_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        files = spark.read.parquet(os.path.join(folder, "article_files.parquet"))
        rows, rejected = read_landed(files)
        expected_rows, expected_bad = brute_force_files(files.toPandas())
        assert multiset(rows.select("file_id", "id", "title", "journal")) == expected_rows
        assert sorted(r.file_id for r in rejected.collect()) == expected_bad


def test_multi_path_is_a_bag(spark, sf001):
    pubs = PM.read_multi_path(spark, sf001)
    parts = [PM.read_trials_csv(spark, sf001), PM.read_pubmed_csv(spark, sf001), PM.read_pubmed_auto(spark, sf001)]
    assert pubs.count() == sum(p.count() for p in parts)
    assert {r.source_type for r in pubs.select("source_type").distinct().collect()} == {"CLINICAL_TRIAL", "PUBMED"}


def test_conform_rejects_missing_fields(spark):
    from quarry.schemas import PUBLICATION, conform
    df = spark.createDataFrame([("1", "t")], "id string, title string")
    try:
        conform(df, PUBLICATION)
    except ValueError as error:
        assert "date" in str(error)
    else:
        raise AssertionError("a missing field must raise")


def test_mentions_jsonl_round_trip(spark):
    # Made-up mention rows for the round trip, with non-ASCII text and literal backslashes.
    rows = [("B01", "FOO", "PUBMED", "1", "Café \\xc3\\x28 FOO™", dt.datetime(2020, 1, 3, 4, 5, 6), None),
            (None, "FOO", "CLINICAL_TRIAL", "", "FOO", None, "Jôurnal")]
    from quarry.schemas import MENTION
    df = spark.createDataFrame(rows, MENTION)
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-jsonl-"), "m")
    sinks.write_mentions_jsonl(df, path)
    text = "".join(open(os.path.join(path, f), encoding="ascii").read() for f in sorted(os.listdir(path))
                   if f.endswith(".json"))
    assert "2020-01-03T04:05:06.000" in text and "\\u00E9" in text.replace("\\u00e9", "\\u00E9")
    assert '"publication_journal":null' in text
    assert multiset(sinks.read_mentions_jsonl(spark, path)) == multiset(df)


def test_transactions_csv_round_trip(spark, sf001):
    typed = src.transactions_from_fields(spark.read.parquet(os.path.join(sf001, "transactions.parquet")))
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-csv-"), "t")
    src.write_transactions_csv(typed, path)
    header = open(os.path.join(path, sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0])).readline()
    assert header.strip() == "order_id,client_id,product_id,product_price,product_quantity,date"
    assert multiset(src.read_transactions_csv(spark, path)) == multiset(typed)
    assert typed.where(F.col("date").isNull()).count() > 0


def test_registered_readers_report_rejected_files(spark, sf001):
    import glob

    root = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(os.path.join(root, "pubmed-files-*")))
    rows = PM.read_pubmed_auto(spark, sf001)
    after = set(glob.glob(os.path.join(root, "pubmed-files-*"))) - before
    assert len(after) == 1
    report = spark.read.parquet(os.path.join(after.pop(), "rejected"))
    assert multiset(report) == multiset(PM.article_files_rejected(spark, sf001))
    assert rows.count() == PM.file_rows(spark, sf001).count()


def test_csv_file_readers(spark):
    folder = tempfile.mkdtemp(prefix="quarry-files-")
    trials = os.path.join(folder, "trials.csv")
    with open(trials, "w", encoding="utf-8") as handle:
        handle.write('id,scientific_title,date,journal\n'
                     'NCT1,"A ""quoted"" title,\nover two lines",27 April 2020,J\n'
                     ',Blank id,01/03/2020,\n'
                     'NCT3,Caf\\xc3\\x28 ô,2020-01-01,K')
    got = [tuple(r) for r in P.read_trials_csv(spark, trials).orderBy("title").collect()]
    assert got == [("NCT1", 'A "quoted" title,\nover two lines', dt.datetime(2020, 4, 27), "J"),
                   (None, "Blank id", dt.datetime(2020, 3, 1), None),
                   ("NCT3", "Caf\\xc3\\x28 ô", dt.datetime(2020, 1, 1), "K")]
    drugs = os.path.join(folder, "drugs.csv")
    with open(drugs, "w", encoding="utf-8") as handle:
        handle.write("atccode,drug\nQ07XA,ZORVANE\n7100231,MELQUITOL")
    assert [tuple(r) for r in P.read_drugs_csv(spark, drugs).collect()] == [
        ("Q07XA", "ZORVANE"), ("7100231", "MELQUITOL")]
    sales_file = os.path.join(folder, "transactions.csv")
    with open(sales_file, "w", encoding="utf-8") as handle:
        handle.write("date,order_id,client_id,prod_id,prod_price,prod_qty\n17/04/22,11,31,120034,70,1\n"
                     "2021-03-04 10:00:00,12,32,120035,8.5,2\n")
    typed = [tuple(r) for r in src.read_raw_transactions_csv(spark, sales_file).collect()]
    assert typed == [(11, 31, 120034, decimal_of("70.00"), 1, dt.datetime(2017, 4, 22)),
                     (12, 32, 120035, decimal_of("8.50"), 2, dt.datetime(2021, 3, 4, 10))]
    products_file = os.path.join(folder, "products.csv")
    with open(products_file, "w", encoding="utf-8") as handle:
        handle.write("product_id,product_type,product_name\n120034,MEUBLE,Étagère\n120035,DECO,Bougie\n")
    assert [tuple(r) for r in src.read_products_csv(spark, products_file).collect()] == [
        (120034, "MEUBLE", "Étagère"), (120035, "DECO", "Bougie")]


def decimal_of(text):
    import decimal
    return decimal.Decimal(text)
