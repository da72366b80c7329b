import pytest

from kestrel.plans import sales
from tests.conftest import rows_of, sql_rows

CASES = [
    ("yearly_sales", sales.YEARLY_SALES_SQL),
    ("yearly_max_order", sales.YEARLY_MAX_ORDER_SQL),
    ("yearly_best_item", sales.YEARLY_BEST_ITEM_SQL),
    ("location_totals", sales.LOCATION_TOTALS_SQL),
    ("top_items_per_location", sales.TOP_ITEMS_PER_LOCATION_SQL),
    ("star_join", sales.STAR_JOIN_SQL),
    ("first_key_total", sales.FIRST_KEY_TOTAL_SQL),
    ("order_items_collect", sales.ORDER_ITEMS_COLLECT_SQL),
    ("orders_without_lines", sales.ORDERS_WITHOUT_LINES_SQL),
    ("sales_catalog_load", sales.SALES_CATALOG_LOAD_SQL),
    ("item_top_amounts", sales.ITEM_TOP_AMOUNTS_SQL),
    ("order_lines_cogroup", sales.ORDER_LINES_COGROUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    got = rows_of(getattr(sales, name)(spark, path))
    assert got == sql_rows(path, sql)


def test_yearly_sales_ordered(spark, sf001):
    years = [r.the_year for r in sales.yearly_sales(spark, sf001).collect()]
    assert years == sorted(years)


def test_item_top_amounts_padded(spark, odd):
    rows = sales.item_top_amounts(spark, odd).collect()
    assert all(len(r.top5) == 5 for r in rows)
    for r in rows:
        vals = [v for v in r.top5 if v is not None]
        assert vals == sorted(vals, reverse=True)
        assert r.top5[:len(vals)] == vals


def test_catalog_load_twice_doubles(spark, sf0001):
    from kestrel.sources.catalog import unique_name
    name = unique_name("orders_twice")
    once = sales.sales_catalog_load(spark, sf0001, name).count()
    twice = sales.sales_catalog_load(spark, sf0001, name).count()
    assert twice == 2 * once
