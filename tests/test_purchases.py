"""Earlier prices, buying spells and baskets against going through the lines one by one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from quarry.operators.purchases import bought_together, buying_spells, price_before_sale
from quarry.schemas import TRANSACTION
from tests.conftest import multiset


@pytest.fixture(scope="module")
def rows():
    """Invented lines: one client and one product hold half of them, many share a time, and every field may be null."""
    chosen = random.Random(4)
    start = datetime(2023, 11, 20)
    lines = []
    for _ in range(1500):
        days = chosen.choice([0, 30, 60, chosen.randrange(900)])
        lines.append((chosen.choice([1, 2, 3, chosen.randrange(300), None]), chosen.choice([7, 7, 7, 8, chosen.randrange(40), None]),
                      chosen.choice([50, 50, 50, chosen.randrange(20), None]), chosen.choice([None, Decimal(chosen.randrange(1, 900)) / 100]),
                      chosen.choice([1, 2, -1, 0, None]), chosen.choice([start + timedelta(days=days, seconds=chosen.choice([0, 0, 1, 86399])), None])))
    return lines + lines[:50]


@pytest.fixture(scope="module")
def lines(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION).repartition(5)


def test_price_before_sale(lines, rows):
    prices = defaultdict(dict)
    for _, _, product, price, _, date in rows:
        if None not in (product, price, date):
            prices[product][date] = min(price, prices[product].get(date, price))
    expected = []
    for row in rows:
        _, _, product, _, _, date = row
        before = max((x for x in prices.get(product, ()) if date and x < date), default=None)
        expected.append((*row, before, before and prices[product][before]))
    assert multiset(price_before_sale(lines)) == sorted(expected, key=repr)


@pytest.mark.parametrize("gap", [30, 1, 400])
def test_buying_spells(lines, rows, gap):
    by_client = defaultdict(list)
    for row in rows:
        if row[1] is not None and row[5] is not None:
            by_client[row[1]].append(row)
    expected = []
    for client, bought in by_client.items():
        bought.sort(key=lambda row: row[5])
        spells = [[bought[0]]]
        for before, row in zip(bought, bought[1:]):
            if row[5] - before[5] >= timedelta(days=gap):
                spells.append([])
            spells[-1].append(row)
        for spell in spells:
            revenue = [price * quantity for _, _, _, price, quantity, _ in spell if price is not None and quantity is not None]
            expected.append((client, spell[0][5], spell[-1][5], len({row[0] for row in spell} - {None}), sum(revenue) if revenue else None))
    found = buying_spells(lines, gap).collect()
    assert {tuple(row) for row in found} == set(expected) and len(found) == len(expected)


def test_bought_together(lines, rows):
    baskets = defaultdict(set)
    for order, client, product, *_ in rows:
        if None not in (order, client, product):
            baskets[order, client].add(product)
    each = Counter(product for basket in baskets.values() for product in basket)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    found = {(row.product_a, row.product_b): row for row in bought_together(lines).collect()}
    assert found.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        assert tuple(found[a, b][2:5]) == (n, each[a], each[b])
        assert found[a, b].lift == pytest.approx(n * len(baskets) / (each[a] * each[b]))


def test_no_lines(spark):
    empty = spark.createDataFrame([], TRANSACTION)
    assert price_before_sale(empty).count() == buying_spells(empty).count() == bought_together(empty).count() == 0
