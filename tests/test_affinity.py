"""Similar films and purchase rules against SQL and counting by hand."""

from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from kestrel.ml import models, similarity
from tests.conftest import rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("block, part", [(500, 1_000_000), (70, 900)])
def test_similar_films_equal_sql(spark, request, monkeypatch, folder, block, part):
    monkeypatch.setattr(similarity, "PART_RATINGS", part)
    monkeypatch.setattr(similarity, "USERS_AT_ONCE", 30)
    folder = request.getfixturevalue(folder)
    found = rows_of(similarity.similar_films(spark, folder, block_films=block))
    assert found == sql_rows(folder, similarity.SIMILAR_FILMS_SQL)


def rules_by_hand(folder, support, confidence):
    baskets = defaultdict(set)
    for row in pq.read_table(f"{folder}/stock_details.parquet", columns=["order_id", "item_id"]).to_pylist():
        baskets[row["order_id"]].add(row["item_id"])
    count = defaultdict(int)
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                count[chosen] += 1
    n = len(baskets)
    for items, freq in count.items():
        if len(items) > 1 and freq >= support * n:
            for item in items:
                rest = tuple(i for i in items if i != item)
                if freq / count[rest] >= confidence:
                    share = freq / count[rest]
                    yield rest, item, freq, round(freq / n, 6), round(share, 6), round(share / (count[item,] / n), 6)


@pytest.mark.parametrize("support, confidence", [(0.005, 0.1), (0.002, 0.5)])
def test_purchase_rules_equal_counting(spark, sf0001, support, confidence):
    expected = sorted(rules_by_hand(sf0001, support, confidence), key=repr)
    assert expected and rows_of(models.purchase_rules(spark, sf0001, support, confidence)) == expected
