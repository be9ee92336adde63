"""Web listings: stored pages to records, pagination, stable ids and address enrichment.

Parsing HTML is the one step Spark's built-in functions cannot express, so
it runs in ``mapInPandas`` over Arrow batches of pages with the standard
library's lenient HTML parser; everything after it (pairing, exploding,
ids, splitting, joins) is built-in column work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import uuid5_hex
from ledgerloom.session import shared_dir
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import Tables

# Ship this module's parsing code with each task, so Python workers need
# only the standard library and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open paragraph, as HTML parsers do.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 "
                     "h5 h6 header hr main menu nav ol p pre section table ul".split())
# Elements ended by the start of a sibling of the same kind: (tag, tags it may end, boundary tags).
IMPLIED_SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# Elements whose content is not document text.
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Default CSS classes of listing names, listing addresses and the result pager.
NAME_CLASS = "listing-name"
ADDRESS_CLASS = "listing-address"
PAGER_CLASS = "pager"


class _ClassText(HTMLParser):
    """Collects the text of elements carrying given class tokens, in document order,
    and the hrefs of links inside them."""

    def __init__(self, classes: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self.classes = classes
        self.records: list[tuple[str, list[str], list[str]]] = []
        self.stack: list[tuple[str, list[int]]] = []
        self.skip = 0

    def _open(self) -> list[int]:
        return [i for _, ids in self.stack for i in ids]

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_TAGS:
            self.skip += 1
            return
        attrs = dict(attrs)
        if tag == "a" and attrs.get("href") is not None:
            for i in self._open():
                self.records[i][2].append(attrs["href"])
        if tag in VOID_TAGS:
            self._record(attrs)
            return
        self._imply_end(tag)
        self.stack.append((tag, self._record(attrs)))

    def _record(self, attrs) -> list[int]:
        """Start a record for each class looked for that the element has."""
        found = [c for c in self.classes if c in (attrs.get("class") or "").split()]
        self.records += [(c, [], []) for c in found]
        return list(range(len(self.records) - len(found), len(self.records)))

    def _close_last(self, names: set[str], boundary: set[str]) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            name = self.stack[depth][0]
            if name in boundary:
                return
            if name in names:
                del self.stack[depth:]
                return

    def _imply_end(self, tag: str) -> None:
        if tag in CLOSES_P:
            self._close_last({"p"}, {"button", "table", "td", "th"})
        if tag in IMPLIED_SIBLINGS:
            names, boundary = IMPLIED_SIBLINGS[tag]
            self._close_last(names, boundary)

    def handle_startendtag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "a" and attrs.get("href") is not None:
            for i in self._open():
                self.records[i][2].append(attrs["href"])
        self._record(attrs)

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS:
            self.skip = max(0, self.skip - 1)
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        if self.skip:
            return
        for i in self._open():
            self.records[i][1].append(data)


def _text(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _parse(html: str | None, classes: tuple[str, ...]) -> list[tuple[str, list[str], list[str]]]:
    p = _ClassText(classes)
    try:
        p.feed(html or "")
        p.close()
    except Exception:
        pass
    return p.records


def _listing_batches(name_class: str, address_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"page_id": [], "position": [], "name": [], "address": []}
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                recs = _parse(html, (name_class, address_class))
                names = [_text(r[1]) for r in recs if r[0] == name_class]
                addrs = [_text(r[1]) for r in recs if r[0] == address_class]
                for pos, (n, a) in enumerate(zip(names, addrs), start=1):
                    out["page_id"].append(pid)
                    out["position"].append(pos)
                    out["name"].append(n)
                    out["address"].append(a)
            if out["page_id"]:
                yield pd.DataFrame(out).astype({"page_id": "int64", "position": "int32"})
    return run


def listings_from_pages(pages: DataFrame, name_class: str = NAME_CLASS,
                        address_class: str = ADDRESS_CLASS, country: str = "FR") -> DataFrame:
    """Name and address records paired by position on each page, tagged with a country."""
    recs = pages.select("page_id", "html").mapInPandas(
        _listing_batches(name_class, address_class),
        "page_id bigint, position int, name string, address string")
    return recs.withColumn("country", F.lit(country))


def extract_listings(spark: SparkSession, root: str, name_class: str = NAME_CLASS,
                     address_class: str = ADDRESS_CLASS, country: str = "FR") -> DataFrame:
    """Listing records extracted from the stored pages."""
    return listings_from_pages(Tables(spark, root).pages, name_class, address_class, country)


def _pager_batches(pager_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, hrefs = [], []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                recs = _parse(html, (pager_class,))
                if recs and recs[-1][2]:
                    ids.append(pid)
                    hrefs.append(recs[-1][2][-1])
            if ids:
                yield pd.DataFrame({"page_id": ids, "href": hrefs}).astype({"page_id": "int64"})
    return run


# Result pages listed at once.
PAGE_BLOCK = 10_000


def pagination_urls(pages: DataFrame, pager_class: str = PAGER_CLASS) -> DataFrame:
    """URLs of result pages 2..N derived from each page's last pager link."""
    links = pages.select("page_id", "html").mapInPandas(_pager_batches(pager_class), "page_id bigint, href string")
    base = F.substring_index("href", "=", 1)
    after = F.expr("substr(href, instr(href, '=') + 1)")
    digits = F.regexp_extract(after, r"^(\d+)", 1)
    n = F.when((F.instr("href", "=") > 0) & (digits != ""), digits.try_cast("int"))
    with_n = links.select("page_id", base.alias("_base"), n.alias("_n")).where(F.col("_n") >= 2)
    # In blocks, so that a link with a huge number makes no huge array.
    blocks = with_n.select("page_id", "_base", "_n", F.explode(F.sequence(F.lit(2), F.col("_n"), F.lit(PAGE_BLOCK))).alias("_first"))
    last = F.when(F.col("_n") - F.col("_first") < PAGE_BLOCK, F.col("_n")).otherwise(F.col("_first") + (PAGE_BLOCK - 1))
    return blocks.select("page_id", F.explode(F.sequence("_first", last)).alias("page_number"), "_base").select(
        "page_id", F.col("page_number").cast("int"),
        F.concat(F.col("_base"), F.lit("="), F.col("page_number").cast("string")).alias("page_url"))


def expand_pagination(spark: SparkSession, root: str, pager_class: str = PAGER_CLASS) -> DataFrame:
    """Further result-page URLs of every stored listing page."""
    return pagination_urls(Tables(spark, root).pages, pager_class)


def stable_listing_id(name: str = "name", street: str = "street"):
    """UUID v5 (DNS name space) of name followed by street; NULL parts read 'None'."""
    text = F.concat(F.coalesce(F.col(name), F.lit("None")), F.coalesce(F.col(street), F.lit("None")))
    return uuid5_hex(text)


def company_listings(t: Tables) -> DataFrame:
    """Distinct (company, name, street) listings from registered company addresses."""
    a = (t.addresses.where(F.col("addressable_type") == "Company")
         .select(F.col("addressable_id").alias("company_id"), "street", "postcode", "city"))
    c = t.companies.select(F.col("id").alias("company_id"), "name")
    return c.join(a, "company_id")


def listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """A stable id for each company listing, the same on every run."""
    listings = company_listings(Tables(spark, root)).select("company_id", "name", "street").distinct()
    return listings.withColumn("listing_id", stable_listing_id())


# Address layout rules by country: street number, street, postcode, city.
ADDRESS_RULES = {
    "FR": r"^\s*(\d+(?:\s?(?:bis|ter|[a-zA-Z])(?=[\s,]))?)?[\s,]*(.*?)\s*,\s*(\d{5}|\d{2}\s\d{3})\s+(.+?)\s*$",
}


def title_case(c):
    """Capitalise each word, also after hyphens: 'BERCY-SUR-LOUE' -> 'Bercy-Sur-Loue'."""
    words = F.split(F.initcap(c), "-")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                              F.substring(w, 2, 1 << 30))), "-")


def split_address(col: str = "address", country: str = "FR"):
    """Struct of street number, title-cased street, postcode and title-cased city.

    Parts that the rule cannot find are empty strings.
    """
    rule = ADDRESS_RULES[country]
    part = lambda i: F.coalesce(F.regexp_extract(F.col(col), rule, i), F.lit(""))
    return F.struct(part(1).alias("street_number"), title_case(part(2)).alias("street"),
                    part(3).alias("postcode"), title_case(part(4)).alias("city"))


def composed_address(street: str = "street", postcode: str = "postcode", city: str = "city"):
    """Listing address text as a directory shows it: 'street, postcode city'."""
    return F.concat_ws(", ", F.col(street), F.concat_ws(" ", F.col(postcode), F.col(city)))


def split_addresses(spark: SparkSession, root: str, country: str = "FR") -> DataFrame:
    """Company listing addresses split into number, street, postcode and city."""
    listings = company_listings(Tables(spark, root)).withColumn("address", composed_address())
    parts = listings.select("company_id", "name", "address", split_address("address", country).alias("p"))
    return parts.select("company_id", "name", "address", "p.*")


def resolve_parts(parts: str = "parts", text: str = "address"):
    """City from city, town or village; street prefixed by the house number only when
    that number is a token of the original text."""
    get = lambda k: F.try_element_at(F.col(parts), F.lit(k))
    city = F.coalesce(get("city"), get("town"), get("village"))
    tokens = F.split(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), ",", " "), r"\s+")
    number = get("house_number")
    has_number = F.coalesce(F.array_contains(tokens, number), F.lit(False))
    street = F.when(has_number & get("road").isNotNull(), F.concat_ws(" ", number, get("road"))).otherwise(get("road"))
    return F.struct(city.alias("city"), street.alias("street"))


def address_parts(split: DataFrame) -> DataFrame:
    """A dictionary of address parts, as a geocoder returns it, from split addresses."""
    entries = F.map_from_arrays(
        F.array(F.lit("house_number"), F.lit("road"), F.lit("postcode"), F.lit("city")),
        F.array(F.nullif("street_number", F.lit("")), F.nullif("street", F.lit("")),
                F.nullif("postcode", F.lit("")), F.nullif("city", F.lit(""))))
    return split.withColumn("parts", F.map_filter(entries, lambda k, v: v.isNotNull()))


def resolve_address_parts(spark: SparkSession, root: str) -> DataFrame:
    """City and numbered street picked from each listing's dictionary of address parts."""
    parts = address_parts(split_addresses(spark, root))
    r = parts.select("company_id", "address", "parts", resolve_parts().alias("r"))
    return r.select("company_id", "address", "parts", "r.city", "r.street")


def normalized_key(col: str):
    """Lower-cased text with runs of blanks and punctuation folded to one blank."""
    return F.trim(F.regexp_replace(F.lower(F.col(col)), r"[\s,.;]+", " "))


def gazetteer_from_addresses(addresses: DataFrame) -> DataFrame:
    """A gazetteer of known postal addresses: key, postcode and a stable place id.

    The address table carries no coordinates, so latitude and longitude
    stay empty until a gazetteer with coordinates is supplied.
    """
    g = addresses.select(composed_address().alias("_a"), F.regexp_replace("postcode", r"\s", "").alias("postcode"))
    g = g.where(F.col("_a") != "").select(normalized_key("_a").alias("geo_key"), "postcode").distinct()
    g = g.groupBy("geo_key").agg(F.min("postcode").alias("postcode"))
    return g.select("geo_key", F.lit(None).cast("double").alias("latitude"),
                    F.lit(None).cast("double").alias("longitude"), "postcode",
                    uuid5_hex(F.col("geo_key")).alias("place_id"))


def geocode(listings: DataFrame, gazetteer: DataFrame, address: str = "address") -> DataFrame:
    """Latitude, longitude, postcode and place id by a left join on the normalised address."""
    keyed = listings.withColumn("geo_key", normalized_key(address))
    return keyed.join(gazetteer, "geo_key", "left").drop("geo_key")


def geocode_listings(spark: SparkSession, root: str) -> DataFrame:
    """Company listings with coordinates, postcode and place id; misses kept empty."""
    t = Tables(spark, root)
    listings = company_listings(t).select("company_id", "name", "street", composed_address().alias("address"))
    listings = listings.withColumn("listing_id", stable_listing_id())
    return geocode(listings, gazetteer_from_addresses(t.addresses)).select(
        "listing_id", "company_id", "name", "address", "latitude", "longitude", "postcode", "place_id")


def enrich_new(listings: DataFrame, enriched: DataFrame | None, gazetteer: DataFrame) -> DataFrame:
    """Geocode and resolve only listings whose id is not yet enriched."""
    new = listings if enriched is None else listings.join(
        enriched.select("listing_id"), "listing_id", "left_anti")
    g = geocode(new, gazetteer.withColumnRenamed("postcode", "geo_postcode"))
    split = g.withColumn("p", split_address("address")).select("*", "p.*").drop("p")
    parts = address_parts(split)
    return parts.withColumn("r", resolve_parts()).select(
        "listing_id", "company_id", "name", "address", "latitude", "longitude", "place_id",
        F.coalesce("geo_postcode", F.nullif("postcode", F.lit(""))).alias("postcode"),
        F.col("r.city").alias("city"), F.col("r.street").alias("resolved_street"))


def enrich_new_listings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Enrich the listings missing from the enriched table, save them, return them."""
    t = Tables(spark, root)
    store = TableStore(spark, target or shared_dir(spark, "listings"))
    listings = (company_listings(t).select("company_id", "name", "street", composed_address().alias("address"))
                .withColumn("listing_id", stable_listing_id()).drop("street").distinct())
    before = store.read("enriched") if store.has("enriched") else None
    fresh = enrich_new(listings, before, gazetteer_from_addresses(t.addresses))
    path = store.write("enriched_batch", fresh)
    batch = spark.read.parquet(path)
    if before is None:
        store.write("enriched", batch)
    else:
        store.change("enriched", batch, "listing_id")
    return batch
