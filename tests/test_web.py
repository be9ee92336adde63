from pyspark.sql import functions as F

from ledgerloom.plans.web import (address_parts, listings_from_pages, pagination_urls, resolve_parts,
                                  split_address)

# Made-up listing pages for the test, including malformed markup and scripts.
PAGES = [
    (1, """<html><body><script>var x = '<div class="nm">fake</div>';</script>
    <div class="item"><h2 class="nm big">North &amp; Sons<br>Depot</h2><p class="ad">12 Mill Road,
       1000   Exampleton</p></div>
    <div class="item"><h2 class="nm">Second</h2><p class="ad">3 rue X, 75001 Paris</p></div>
    <div class="item"><h2 class="nm">Surplus name</h2></div>
    <ul class="pager"><li><a href="/list?page=2">2</a></li><li><a href="/list?page=7&x=1">7</a></li></ul>
    </body></html>"""),
    (2, """<div class="ad">Only address</div><div class="pager"><a href="/p?page=1">1</a></div>"""),
    (3, """<p class="nm">Unclosed <b>bold<p class="ad">Addr <i>one</p><div class="pager"></div>"""),
    (4, "<div class='pager'><a href='/noequals'>x</a></div>"),
]


def test_extract_listings_pairs_by_position(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, html string")
    got = sorted(tuple(r) for r in listings_from_pages(pages, "nm", "ad", "FR").collect())
    assert got == [(1, 1, "North & SonsDepot", "12 Mill Road, 1000 Exampleton", "FR"),
                   (1, 2, "Second", "3 rue X, 75001 Paris", "FR"),
                   (3, 1, "Unclosed bold", "Addr one", "FR")]


def test_expand_pagination(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, html string")
    got = sorted(tuple(r) for r in pagination_urls(pages, "pager").collect())
    assert got == [(1, i, f"/list?page={i}") for i in range(2, 8)]


def test_split_and_resolve_addresses(spark):
    df = spark.createDataFrame([("12 bis rue de la paix, 75002 PARIS",), ("no digits here",),
                                ("7, chemin du lac, 01 234 Saint-jean-de-luz",)], "address string")
    parts = df.select("address", split_address("address").alias("p")).select("address", "p.*")
    got = [tuple(r) for r in parts.collect()]
    assert got[0] == ("12 bis rue de la paix, 75002 PARIS", "12 bis", "Rue De La Paix", "75002", "Paris")
    assert got[1][1:] == ("", "", "", "")
    assert got[2][1:] == ("7", "Chemin Du Lac", "01 234", "Saint-Jean-De-Luz")
    res = address_parts(parts).select(resolve_parts().alias("r")).collect()
    assert res[0].r.city == "Paris" and res[0].r.street == "Rue De La Paix"
    assert res[2].r.street == "7 Chemin Du Lac"


def test_enrichment_is_incremental(spark, small, workdir):
    from ledgerloom.plans.web import enrich_new_listings
    first = enrich_new_listings(spark, small, target=f"{workdir}/listings")
    n = first.count()
    assert n > 0 and first.select("listing_id").distinct().count() == n
    second = enrich_new_listings(spark, small, target=f"{workdir}/listings")
    assert second.count() == 0
    from ledgerloom.sources.store import TableStore
    assert TableStore(spark, f"{workdir}/listings").read("enriched").count() == n


def test_huge_page_numbers_are_listed_in_blocks(spark):
    pages = spark.createDataFrame([(1, "<ul class='pager'><li><a href='/list?page=25003'>last</a></li></ul>"), (2, "<ul class='pager'><li><a href='/list?page=2'>last</a></li></ul>")], "page_id long, html string")
    found = pagination_urls(pages, "pager").groupBy("page_id").agg(F.count("*").alias("n"), F.count_distinct("page_number").alias("d"), F.max("page_number").alias("last")).collect()
    assert sorted(map(tuple, found)) == [(1, 25002, 25002, 25003), (2, 1, 1, 2)]
