"""The four catalogue tasks and the integrity checks on a six-product catalogue.

The catalogue and reviews are made up for the test; maps are built with SQL
``map(...)`` so their entry order is explicit.
"""

import pytest

from shelfwise.operators import catalog as C
from shelfwise.operators import enrich as E
from shelfwise.operators import integrity as I
from shelfwise.plans import catalog as P

TINY_PRODUCTS = """
SELECT * FROM VALUES
  ('B000000001', 'Red  Widget', 10D, array(array('Books', 'Fiction')), map('Books', 100),
   map('also_viewed', array('B000000002', 'B000000002', 'B000000003', 'B000000004', 'X000000009'))),
  ('B000000002', '', 20D, array(array('Books'), array('Toys')), map('Toys', 300, 'Books', 5),
   map('also_viewed', CAST(array() AS array<string>))),
  ('B000000003', CAST(NULL AS string), CAST(NULL AS double), array(array('')),
   CAST(map() AS map<string,int>), CAST(NULL AS map<string,array<string>>)),
  ('B000000004', 'unknown', 50D, CAST(array() AS array<array<string>>), CAST(NULL AS map<string,int>),
   map('also_bought', array('B000000001'))),
  ('B000000005', 'Blue Bolt', 40D, CAST(NULL AS array<array<string>>), map('Music', 200),
   map('also_viewed', array('B000000003'))),
  ('B000000006', ' ', CAST(NULL AS double), array(array('Toys')), CAST(NULL AS map<string,int>),
   map('also_viewed', array('B000000001', 'B000000005')))
AS t(asin, title, price, categories, salesRank, related)
"""

TINY_REVIEWS = """
SELECT * FROM VALUES
  ('B000000001', 5D), ('B000000001', 3D), ('B000000001', CAST(NULL AS double)), ('B000000002', 2D),
  ('B000000004', CAST(NULL AS double)), ('B000000005', 1D), ('B000000005', 2D), ('X000000009', 4D)
AS t(asin, overall)
"""


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.sql(TINY_PRODUCTS), spark.sql(TINY_REVIEWS)


def close(row, expected):
    for k, v in expected.items():
        got = row[k]
        if v is None:
            assert got is None, k
        else:
            assert got == pytest.approx(v, rel=1e-6), k


def test_rating_enrichment_summary(tiny):
    products, reviews = tiny
    row = P.rating_enrichment_summary_of(E.rating_enrichment(products, reviews)).first()
    close(row, {"count_total": 6, "mean_meanRating": 2.5, "variance_meanRating": 1.75, "numNulls_meanRating": 3,
                "mean_countRating": 1.25, "variance_countRating": 0.916667, "numNulls_countRating": 2})


def test_unreviewed_and_unrated_products(tiny):
    products, reviews = tiny
    rows = {r["asin"]: r for r in E.rating_enrichment(products, reviews).collect()}
    assert rows["B000000003"]["countRating"] is None
    assert rows["B000000004"]["countRating"] == 0 and rows["B000000004"]["meanRating"] is None


def test_catalog_flatten_summary(tiny):
    products, _ = tiny
    row = P.catalog_flatten_summary_of(C.flatten_catalog(products)).first()
    close(row, {"count_total": 6, "mean_bestSalesRank": 200, "variance_bestSalesRank": 10000,
                "numNulls_category": 3, "countDistinct_category": 2, "numNulls_bestSalesCategory": 3,
                "countDistinct_bestSalesCategory": 3})


def test_first_sales_rank_entry_is_not_the_smallest(tiny):
    products, _ = tiny
    row = C.flatten_catalog(products).where("asin = 'B000000002'").first()
    assert (row["bestSalesCategory"], row["bestSalesRank"]) == ("Toys", 300)


def test_also_viewed_prices_summary(tiny):
    products, _ = tiny
    row = P.also_viewed_prices_summary_of(E.also_viewed_prices(products)).first()
    close(row, {"count_total": 6, "mean_meanPriceAlsoViewed": 27.5, "variance_meanPriceAlsoViewed": 12.5,
                "numNulls_meanPriceAlsoViewed": 4, "mean_countAlsoViewed": 2.666667,
                "variance_countAlsoViewed": 4.333333, "numNulls_countAlsoViewed": 3})


def test_impute_catalog_summary(tiny):
    products, _ = tiny
    imputed = C.impute_prices(products)
    row = P.impute_catalog_summary_of(imputed).first()
    close(row, {"count_total": 6, "mean_meanImputedPrice": 30, "variance_meanImputedPrice": 200,
                "numNulls_meanImputedPrice": 0, "mean_medianImputedPrice": 26.666667,
                "variance_medianImputedPrice": 226.666667, "numNulls_medianImputedPrice": 0,
                "numUnknowns_unknownImputedTitle": 3})
    filled = {r["asin"]: r for r in imputed.collect()}
    assert filled["B000000003"]["medianImputedPrice"] == 20
    assert filled["B000000006"]["unknownImputedTitle"] == " "


def test_integrity(tiny):
    products, reviews = tiny
    edges = E.relation_edges(products)
    assert [r["id"] for r in I.dangling_ids(edges, products).collect()] == ["X000000009"]
    assert [r["asin"] for r in I.unreferenced(products, edges).collect()] == ["B000000006"]
    row = I.orphan_summary(reviews, products.select("asin")).first()
    assert (row["flag"], row["n_rows"], row["n_ids"]) == (1, 1, 1)


def test_empty_catalog(spark, tiny):
    products, reviews = tiny
    empty = products.limit(0)
    row = P.impute_catalog_summary_of(C.impute_prices(empty)).first()
    assert row["count_total"] == 0 and row["mean_meanImputedPrice"] is None
    assert E.rating_enrichment(empty, reviews).count() == 0
