"""Physical plans: Python only where the similarity ratio needs it, no nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import mentions, sales


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [mentions.exact_mentions, sales.revenue_per_date, sales.daily_sales_report,
                                   sales.client_sales_report, mentions.title_vocabulary])
def test_native_paths_have_no_python(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert "EvalPython" not in text and "NestedLoop" not in text and "CartesianProduct" not in text


def test_fuzzy_path_looks_words_up_once(spark, sf0001):
    text = plan_text(mentions.fuzzy_pubmed_mentions(spark, sf0001))
    publications = [line for line in text.splitlines() if line.startswith("ReadSchema") and "journal" in line]
    assert len(publications) == 1 and "hashpartitioning" not in text


def test_word_pairs_are_scored_in_arrow_batches(spark, sf0001):
    text = plan_text(mentions.score_word_pairs(spark, sf0001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
    assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_sales_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(sales.revenue_per_date(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("source_file" not in line and "client_id" not in line for line in schemas)


def test_dictionary_join_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_text(mentions.exact_mentions(spark, sf0001))


@pytest.mark.parametrize("query, scans", [(mentions.exact_pubmed_mentions, 1), (mentions.exact_trial_mentions, 1)])
def test_exact_matching_reads_publications_once_without_a_shuffle(spark, sf0001, query, scans):
    text = plan_text(query(spark, sf0001))
    publications = [line for line in text.splitlines() if line.startswith("ReadSchema") and "journal" in line]
    assert len(publications) == scans and "hashpartitioning" not in text
