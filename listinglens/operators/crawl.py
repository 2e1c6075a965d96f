"""Crawl: fetched pages to links, detail fields, listings and rejects.

Fetching is replaced by the stored fetch log: a URL's page is its latest
fetch.  HTML is parsed once per distinct page inside Arrow-batched pandas
UDFs; everything else (joins of links to pages, URL prefixing, attribute
maps, description clean-up, reject rules) is expressed with built-in
functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from ..functions import html
from ..functions.text import unicode_strip
from ..session import ship_package

# Page selectors of the listing site.
LINK_LIST_CLASS = "ulpro"
PRICE_BOX_CLASS = "proright"
ID_BOX_CLASS = "proleft"
GALLERY_CLASS = "property-gallery-preview property-box-image-inner"
ATTRIBUTE_LIST_CLASS = "ultech"
DESCRIPTION_BOX_CLASS = "dbox"
# Separator between an attribute's name and value: colon, no-break space.
ATTRIBUTE_SEPARATOR = ":\u00a0"
# Index pages are numbered: ``.../next-page-<N>.html``.
SEED_URL_PATTERN = r"next-page-(\d+)\.html$"

_TEXTS = T.ArrayType(T.StringType())
INDEX_ITEMS_SCHEMA = T.StructType([T.StructField("has_list", T.BooleanType()), T.StructField("hrefs", _TEXTS)])
DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("title", "price", "id")]
    + [T.StructField(c, _TEXTS) for c in ("srcs", "attr_texts", "desc_texts")])


def seed_urls(spark, template: str, pages: int = 10) -> DataFrame:
    """Index-page URLs for pages 1..pages: ``page_no, url`` from a ``%d`` template."""
    return spark.range(1, pages + 1).select(
        F.col("id").cast("int").alias("page_no"), F.format_string(template, F.col("id")).alias("url"))


def latest_fetches(crawled_pages: DataFrame) -> DataFrame:
    """One row per URL from its latest fetch (fetched_at, then page_id).

    ``content`` is kept only for status 200: any other outcome counts as
    no page.  ``ok`` tells whether a page is available.
    """
    order = F.struct("fetched_at", "page_id")
    latest = crawled_pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "kind", "status", "content", "error"), order).alias("f"))
    ok = F.coalesce(F.col("f.status") == 200, F.lit(False))
    return latest.select(
        "url", "f.page_id", "f.kind", "f.status",
        F.when(ok, F.col("f.content")).alias("content"), "f.error",
    ).withColumn("ok", F.col("content").isNotNull())


def seed_pages(latest: DataFrame) -> DataFrame:
    """Index pages with their page number: ``page_no, url, ok, content``."""
    page_no = F.regexp_extract("url", SEED_URL_PATTERN, 1)
    return latest.where((F.col("kind") == "index") & F.col("url").rlike(SEED_URL_PATTERN)).select(
        page_no.cast("int").alias("page_no"), "url", "ok", "content")


def _index_row(root) -> tuple:
    """``(has_list, hrefs)`` of an index page: one entry per item, null without a link."""
    ul = root.find("ul", token=LINK_LIST_CLASS)
    if ul is None:
        return (False, [])
    hrefs = []
    for li in ul.find_all("li"):
        a = li.find("a")
        hrefs.append(a.attrs.get("href") if a is not None else None)
    return (True, hrefs)


@pandas_udf(INDEX_ITEMS_SCHEMA)
def _index_items(bodies: pd.Series) -> pd.DataFrame:
    rows = []
    for body in bodies:
        text = html.decode_body(body)
        rows.append(_index_row(html.parse(text)) if text is not None else (False, []))
    return pd.DataFrame(rows, columns=["has_list", "hrefs"])


def index_items(seeds: DataFrame) -> DataFrame:
    """List items of each fetched seed page: ``page_no, source, has_list, hrefs``.

    ``hrefs`` holds one entry per ``li`` of the first link list, null
    where the item has no link.
    """
    ship_package(seeds.sparkSession)
    parsed = seeds.where("ok").select("page_no", F.col("url").alias("source"),
                                      _index_items(F.col("content")).alias("p"))
    return parsed.select("page_no", "source", "p.has_list", "p.hrefs")


def extract_links(items: DataFrame, base_url: str) -> tuple[DataFrame, DataFrame]:
    """``(links, rejects)``: one absolute URL per item, and items without a link.

    URLs are made absolute by plain prefixing.  Repeated links are kept;
    an item without a usable href keeps its position and gives a reject.
    """
    exploded = items.select("page_no", "source", F.posexplode("hrefs").alias("link_pos", "href"))
    links = exploded.where(F.col("href").isNotNull()).select(
        "page_no", F.col("link_pos").cast("int").alias("link_pos"),
        F.concat(F.lit(base_url), F.col("href")).alias("url"))
    rejects = exploded.where(F.col("href").isNull()).select(
        F.lit("link").alias("stage"), "page_no", F.col("link_pos").cast("int").alias("link_pos"),
        "source", F.lit("list item without a link").alias("reason"))
    return links, rejects


def _detail_row(root) -> tuple:
    """The six raw fields of a detail page; null where the element is missing."""
    h1 = root.find("h1")
    price_box = root.find("div", token=PRICE_BOX_CLASS)
    id_box = root.find("div", token=ID_BOX_CLASS)
    price = price_box.find("span") if price_box is not None else None
    ident = id_box.find("span") if id_box is not None else None
    gallery = root.find("div", exact_class=GALLERY_CLASS)
    attributes = root.find("ul", token=ATTRIBUTE_LIST_CLASS)
    description = root.find("div", token=DESCRIPTION_BOX_CLASS)
    return (
        h1.text() if h1 is not None else None,
        price.text() if price is not None else None,
        ident.text() if ident is not None else None,
        [img.attrs.get("src") for img in gallery.find_all("img")] if gallery is not None else None,
        [li.text() for li in attributes.find_all("li")] if attributes is not None else None,
        [div.text() for div in description.find_all("div")] if description is not None else None,
    )


@pandas_udf(DETAIL_SCHEMA)
def _detail_fields(bodies: pd.Series) -> pd.DataFrame:
    rows = []
    for body in bodies:
        text = html.decode_body(body)
        rows.append(_detail_row(html.parse(text)) if text is not None else (None,) * 6)
    return pd.DataFrame(rows, columns=["title", "price", "id", "srcs", "attr_texts", "desc_texts"])


def extract_detail_fields(latest: DataFrame) -> DataFrame:
    """The six raw fields of every fetched detail page, one parse per page.

    A missing element gives a null field; a container that is present but
    empty gives an empty array.
    """
    ship_package(latest.sparkSession)
    pages = latest.where((F.col("kind") == "detail") & F.col("ok")).select("url", "content")
    return pages.select("url", _detail_fields(F.col("content")).alias("d")).select("url", "d.*")


def _reject_reason() -> Column:
    missing = [F.col(c).isNull() for c in ("title", "price", "id", "srcs", "attr_texts", "desc_texts")]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    return (F.when(any_missing, F.lit("missing element"))
            .when(F.exists("srcs", lambda s: s.isNull()), F.lit("image without src"))
            .when(F.exists("attr_texts", lambda t: ~t.contains(ATTRIBUTE_SEPARATOR)),
                  F.lit("attribute without separator")))


def _attribute_map(texts: Column) -> Column:
    """Name -> value of ``name:\\u00a0value`` texts; a repeated name keeps its last value."""
    entries = F.transform(texts, lambda t: F.struct(
        F.get(F.split(t, ATTRIBUTE_SEPARATOR), 0).alias("key"),
        F.get(F.split(t, ATTRIBUTE_SEPARATOR), 1).alias("value")))
    last_only = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries) - i - 1), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last_only)


def assemble_listings(fields: DataFrame, base_url: str) -> tuple[DataFrame, DataFrame]:
    """``(listings, rejects)`` from raw detail fields.

    Rejects a page with any missing element, an image without src or an
    attribute without the separator.  Otherwise builds absolute image
    URLs, the attribute map and the description (each block stripped of
    Unicode white space, joined by newlines).
    """
    judged = fields.withColumn("reason", _reject_reason())
    accepted = judged.where(F.col("reason").isNull()).select(
        "url", "title", "price",
        F.transform("srcs", lambda s: F.concat(F.lit(base_url), s)).alias("image_urls"),
        _attribute_map(F.col("attr_texts")).alias("property_info"),
        F.array_join(F.transform("desc_texts", unicode_strip), "\n").alias("description"),
        "id")
    rejected = judged.where(F.col("reason").isNotNull()).select("url", "reason")
    return accepted, rejected


PAGE_SCHEMA = T.StructType(list(INDEX_ITEMS_SCHEMA.fields) + list(DETAIL_SCHEMA.fields))


def _parse_one(kind: str, body) -> tuple:
    text = html.decode_body(body)
    if text is None:
        return (None, None) + (None,) * 6
    root = html.parse(text)
    if kind == "index":
        return _index_row(root) + (None,) * 6
    return (None, None) + _detail_row(root)


@pandas_udf(PAGE_SCHEMA)
def _parse_page(kinds: pd.Series, bodies: pd.Series) -> pd.DataFrame:
    rows = [_parse_one(k, b) for k, b in zip(kinds, bodies)]
    return pd.DataFrame(rows, columns=[f.name for f in PAGE_SCHEMA.fields])


def parse_pages(crawled_pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Parse every fetched page once into one small table.

    One row per URL (its latest fetch): ``url, kind, ok, page_no`` plus the
    index-list columns (``has_list, hrefs``) for index pages and the raw
    detail fields for detail pages; the body is dropped.  Pages are
    spread by URL hash over ``partitions`` tasks (default: the cluster's
    parallelism) because parsing is CPU work that adaptive coalescing
    would otherwise pack into a few tasks.
    """
    ship_package(crawled_pages.sparkSession)
    latest = latest_fetches(crawled_pages)
    n = partitions or crawled_pages.sparkSession.sparkContext.defaultParallelism
    page_no = F.when((F.col("kind") == "index") & F.col("url").rlike(SEED_URL_PATTERN),
                     F.regexp_extract("url", SEED_URL_PATTERN, 1).cast("int"))
    spread = latest.repartition(n, "url")
    parsed = spread.select("url", "kind", "ok", page_no.alias("page_no"),
                           F.when(F.col("ok"), _parse_page(F.col("kind"), F.col("content"))).alias("p"))
    return parsed.select("url", "kind", "ok", "page_no", "p.*")


def split_parsed(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(fetches, seeds, items, fields)`` views of a parsed page table."""
    fetches = pages.select("url", "kind", "ok")
    seeds = pages.where(F.col("page_no").isNotNull()).select("page_no", "url", "ok")
    items = pages.where(F.col("page_no").isNotNull() & F.col("ok")).select(
        "page_no", F.col("url").alias("source"), "has_list", "hrefs")
    fields = pages.where((F.col("kind") == "detail") & F.col("ok")).select(
        "url", "title", "price", "id", "srcs", "attr_texts", "desc_texts")
    return fetches, seeds, items, fields


def _shaped(fields: DataFrame, base_url: str) -> DataFrame:
    """Detail fields with the reject reason and, for accepted pages, the listing columns."""
    judged = fields.withColumn("reason", _reject_reason())
    ok = F.col("reason").isNull()
    return judged.select(
        "url", "reason",
        F.when(ok, F.col("title")).alias("title"), F.when(ok, F.col("price")).alias("price"),
        F.when(ok, F.transform("srcs", lambda s: F.concat(F.lit(base_url), s))).alias("image_urls"),
        F.when(ok, _attribute_map(F.col("attr_texts"))).alias("property_info"),
        F.when(ok, F.array_join(F.transform("desc_texts", unicode_strip), "\n")).alias("description"),
        F.when(ok, F.col("id")).alias("id"))


LISTING_COLUMNS = ["page_no", "link_pos", "url", "title", "price", "image_urls", "property_info",
                   "description", "id"]


def link_outcomes(fetches: DataFrame, items: DataFrame, fields: DataFrame, base_url: str) -> DataFrame:
    """One row per list item of every fetched seed page with what became of it.

    ``stage`` is null for an accepted listing, else the failing stage
    ('link', 'detail_fetch' or 'extract') with a ``reason``.  Repeated
    links keep one row per occurrence; each distinct page was parsed
    once, and the joins here run on small parsed tables.
    """
    exploded = items.select("page_no", "source", F.posexplode("hrefs").alias("link_pos", "href"))
    links = exploded.select(
        "page_no", F.col("link_pos").cast("int").alias("link_pos"), "source",
        F.when(F.col("href").isNotNull(), F.concat(F.lit(base_url), F.col("href"))).alias("url"))
    joined = (links.join(fetches.select("url", F.col("ok").alias("_fetched")), "url", "left")
              .join(_shaped(fields, base_url), "url", "left"))
    stage = (F.when(F.col("url").isNull(), F.lit("link"))
             .when(~F.coalesce(F.col("_fetched"), F.lit(False)), F.lit("detail_fetch"))
             .when(F.col("reason").isNotNull() | F.col("id").isNull(), F.lit("extract")))
    reason = (F.when(F.col("url").isNull(), F.lit("list item without a link"))
              .when(F.col("_fetched").isNull(), F.lit("never fetched"))
              .when(~F.col("_fetched"), F.lit("fetch failed"))
              .otherwise(F.coalesce(F.col("reason"), F.lit("not a detail page"))))
    return joined.select(*LISTING_COLUMNS, "source", stage.alias("stage"),
                         F.when(stage.isNotNull(), reason).alias("reason"))


def crawl_outputs(outcomes: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(listings, rejects, fanout)`` from link outcomes.

    ``listings`` has one row per accepted link occurrence (``page_no,
    link_pos, url`` and the six listing fields); ``rejects`` one row per
    failure (seed pages not fetched included); ``fanout`` per seed page
    the numbers of items, links, listings and rejects.
    """
    listings = outcomes.where(F.col("stage").isNull()).select(*LISTING_COLUMNS)
    item_rejects = outcomes.where(F.col("stage").isNotNull()).select(
        "stage", "page_no", "link_pos",
        F.when(F.col("stage") == "link", F.col("source")).otherwise(F.col("url")).alias("source"), "reason")
    index_rejects = seeds.where(~F.col("ok")).select(
        F.lit("index_fetch").alias("stage"), "page_no", F.lit(None).cast("int").alias("link_pos"),
        F.col("url").alias("source"), F.lit("index page not fetched").alias("reason"))
    rejects = index_rejects.unionByName(item_rejects)
    per_page = outcomes.groupBy("page_no").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("url").alias("links"),
        F.count(F.when(F.col("stage").isNull(), 1)).alias("listings"),
        F.count("stage").alias("rejects"))
    fanout = seeds.select("page_no", F.col("ok").alias("fetched")).join(per_page, "page_no", "left").select(
        "page_no", "fetched", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("items", "links", "listings", "rejects")])
    return listings, rejects, fanout


def crawl(fetches: DataFrame, seeds: DataFrame, items: DataFrame, fields: DataFrame,
          base_url: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole crawl from parsed pages: ``(listings, rejects, fanout)``."""
    return crawl_outputs(link_outcomes(fetches, items, fields, base_url), seeds)


def refetch_drift(crawled_pages: DataFrame) -> DataFrame:
    """URLs whose successful fetches returned different bodies.

    Per URL fetched successfully more than once: ``ok_fetches``,
    ``distinct_bodies`` and ``latest_changed`` (the latest successful body
    differs from some earlier successful one).  Bodies are compared by a
    SHA-256 digest computed where the page is read, so only digests are
    shuffled, and the per-URL aggregation is partial in every task.
    """
    ok = crawled_pages.where((F.col("status") == 200) & F.col("content").isNotNull()).select(
        "url", "fetched_at", "page_id", F.sha2(F.col("content"), 256).alias("digest"))
    per_url = ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("ok_fetches"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.max_by("digest", F.struct("fetched_at", "page_id")).alias("_latest"),
        F.min("digest").alias("_low"), F.max("digest").alias("_high"))
    # Some earlier body differs from the latest exactly when not all digests are equal.
    return per_url.where(F.col("ok_fetches") > 1).select(
        "url", "ok_fetches", "distinct_bodies", (F.col("_low") != F.col("_high")).alias("latest_changed"))
