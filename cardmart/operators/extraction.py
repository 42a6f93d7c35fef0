"""Page extraction: from stored page fetches to the two raw string tables.

Works on the element table of ``sources.pages.page_elements``.  Link
discovery, infobox pairs, header mapping, results-table choice and the
list fallback are all DataFrame operations keyed by ``page_id``, so the
Python parser touches each page exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import non_blank, ws_trim

SITE = "https://fanwiki.example"
CATEGORY_MARK = "/wiki/Category:"

# Output columns of the wide infobox table, in order.
INFOBOX_COLUMNS = ["event", "tagline", "brand", "buy_rate", "attendance", "city", "date", "promotion", "venue"]
RESULT_COLUMNS = ["No.", "Results", "Stipulations", "Times"]


# ------------------------------------------------------------- quarantine


def quarantine_reason() -> Column:
    """Why a fetch cannot be scraped, or NULL for a usable fetch."""
    html = F.col("html")
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~non_blank(html), F.lit("empty"))
        .when(~html.contains("<"), F.lit("unparsed"))
    )


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be scraped, with the reason; truncated markup is usable."""
    return pages.select("page_id", "url", "status", quarantine_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def has_markup() -> Column:
    """Whether a fetch succeeded and isn't blank."""
    return F.coalesce(F.col("status") == 200, F.lit(False)) & non_blank("html")


def good_pages(pages: DataFrame) -> DataFrame:
    """Fetches that are scraped; one with text but no tags gives no elements."""
    return pages.filter(has_markup())


# ------------------------------------------------------------------ links


def category_series(url: Column) -> Column:
    """Series of a category page url: text after ``Category:`` less ``_events``,
    underscores read as spaces."""
    after = F.substring_index(url, "Category:", -1)
    return F.regexp_replace(F.regexp_replace(after, "_events$", ""), "_", " ")


def event_links(pages: DataFrame, elements: DataFrame, site: str = SITE) -> DataFrame:
    """Qualifying event links of category pages: (series, title, url, year)."""
    cats = pages.filter((F.col("status") == 200) & F.col("url").contains(CATEGORY_MARK)).select(
        "page_id", category_series(F.col("url")).alias("series")
    )
    links = elements.filter((F.col("kind") == "a") & F.col("in_category")).select("page_id", "href", "title")
    j = links.join(cats, "page_id")
    title, href, series = F.col("title"), F.col("href"), F.col("series")
    ok = (
        title.contains("(") & title.contains(")") & title.contains(series)
        & href.contains(F.regexp_replace(series, " ", "_"))
    )
    year = F.coalesce(F.regexp_extract(title, r"(\d{4})", 1).try_cast("int"), F.lit(0))
    return (
        j.filter(ok)
        .select("series", "title", F.concat(F.lit(site), href).alias("url"))
        .distinct()
        .select("series", "title", "url", year.alias("year"))
    )


def linked_fetches(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Usable fetches of linked event pages with the link title: (page_id, link_title)."""
    titles = links.groupBy("url").agg(F.min("title").alias("link_title"))
    return good_pages(pages).select("page_id", "url").join(titles, "url").select("page_id", "link_title")


# ---------------------------------------------------------------- infobox


def _infobox_table(elements: DataFrame) -> DataFrame:
    """Per page, the first table whose class contains ``infobox``: (page_id, tbl, caption)."""
    t = elements.filter((F.col("kind") == "table") & F.col("cls").contains("infobox"))
    return t.groupBy("page_id").agg(F.min_by(F.struct("tbl", "text"), F.col("tbl")).alias("_t")).select(
        "page_id", F.col("_t.tbl").alias("tbl"), F.col("_t.text").alias("caption")
    )


def _raw_pairs(elements: DataFrame) -> DataFrame:
    """(page_id, row, key, value) from rows holding a th and a td: first of each."""
    box = _infobox_table(elements).select("page_id", "tbl")
    cells = elements.filter(F.col("kind") == "cell").join(box, ["page_id", "tbl"])
    return (
        cells.groupBy("page_id", "row")
        .agg(
            F.min_by("text", F.when(F.col("tag") == "th", F.col("col"))).alias("key"),
            F.min_by("text", F.when(F.col("tag") == "td", F.col("col"))).alias("value"),
            F.count_if(F.col("tag") == "th").alias("_n_th"),
            F.count_if(F.col("tag") == "td").alias("_n_td"),
        )
        .filter((F.col("_n_th") > 0) & (F.col("_n_td") > 0))
        .select("page_id", "row", "key", "value")
    )


def _folded_key(key: Column) -> Column:
    """Key compared ignoring case, spaces and no-break spaces."""
    return F.lower(F.regexp_replace(key, "[ \\u00a0]", ""))


def infobox_pairs(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """(page_id, key, value) per linked fetch, with tagline and brand variants merged."""
    return _positioned_pairs(elements, fetches).select("page_id", "key", "value")


def _positioned_pairs(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """(page_id, key, value, pos) per linked fetch, with tagline and brand variants merged.

    A repeated key keeps its last value and first position; every page gets
    a ``Tagline`` row (``''`` when it has none).
    """
    raw = _raw_pairs(elements).join(fetches.select("page_id"), "page_id", "left_semi")
    dedup = raw.groupBy("page_id", "key").agg(
        F.max_by("value", "row").alias("value"), F.min("row").alias("pos")
    )
    folded = _folded_key(F.col("key"))
    is_tag = folded.isin("tagline", "tagline(s)")
    tag_rank = F.when(F.col("key") == "Tagline", 0).otherwise(1)
    tag = (
        dedup.filter(is_tag & non_blank("value"))
        .groupBy("page_id")
        .agg(F.min_by("value", F.struct(tag_rank, F.col("pos"))).alias("value"))
    )
    tag = fetches.select("page_id").join(tag, "page_id", "left").select(
        "page_id", F.lit("Tagline").alias("key"), F.coalesce("value", F.lit("")).alias("value"),
        F.lit(-1).alias("pos"),
    )
    relabel = (
        F.when(folded.isin("brand(s)", "brands"), F.lit("brand"))
        .when(folded == "buyrate", F.lit("buy_rate"))
        .otherwise(F.col("key"))
    )
    rest = dedup.filter(~is_tag).select("page_id", relabel.alias("key"), "value", "pos")
    rest = rest.groupBy("page_id", "key").agg(F.max_by("value", "pos").alias("value"), F.min("pos").alias("pos"))
    return tag.unionByName(rest)


def extract_infobox_table(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """One wide row of infobox strings per linked fetch, labelled by its link title."""
    pairs = _positioned_pairs(elements, fetches)
    # Keys differing only in case collide here; the last by position wins.
    pairs = pairs.groupBy("page_id", F.lower("key").alias("k")).agg(F.max_by("value", "pos").alias("value"))
    k = F.col("k")
    wide = pairs.groupBy("page_id").agg(
        *[F.max(F.when(k == c, F.col("value"))).alias(c) for c in INFOBOX_COLUMNS[1:]]
    )
    out = fetches.join(wide, "page_id", "left")
    return out.select("page_id", F.col("link_title").alias("event"), *INFOBOX_COLUMNS[1:])


def infobox_master(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per linked fetch with a field for every infobox key that any page has: page_id and ``fields``.

    ``fields`` lists (name, value) in the order of the table's columns: Event (the link title, in place of a key of that name), Tagline,
    brand and buy_rate if any page has them, then all other keys by code point.  A key that a page lacks gives ''.
    """
    pairs = _positioned_pairs(elements, fetches).filter(F.col("key") != "Event")
    keys = {r.key for r in pairs.select("key").distinct().collect()}  # the columns of one table
    leading = ["Tagline", *(k for k in ("brand", "buy_rate") if k in keys)]
    names = [*leading, *sorted(keys - set(leading))]
    boxes = pairs.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_box"))
    field = lambda name, value: F.struct(name.alias("name"), value.alias("value"))
    found = F.transform(F.array(*map(F.lit, names)), lambda n: field(n, F.coalesce(F.try_element_at("_box", n), F.lit(""))))
    event = F.array(field(F.lit("Event"), F.col("link_title")))
    return fetches.join(boxes, "page_id").select("page_id", F.concat(event, found).alias("fields"))


# ---------------------------------------------------------------- results


def canonical_header(text: Column) -> Column:
    """Canonical results column of a header cell, or NULL."""
    t = F.lower(ws_trim(F.regexp_replace(F.regexp_replace(text, r"(?d)\[.*?\]", ""), r"\s+", " ")))
    return (
        F.when(t.isin("no", "no."), F.lit("No."))
        .when(t.contains("result"), F.lit("Results"))
        .when(t.startswith("stipul"), F.lit("Stipulations"))
        .when(t.startswith("time"), F.lit("Times"))
    )


def _event_page_ids(pages: DataFrame) -> DataFrame:
    return good_pages(pages).filter(~F.col("url").contains(CATEGORY_MARK)).select("page_id")


def results_header_map(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Every header spelling of results tables with its canonical column and page count."""
    tables = elements.filter((F.col("kind") == "table") & F.col("cls").contains("wikitable")).select("page_id", "tbl")
    cells = elements.filter(F.col("kind") == "cell").join(tables, ["page_id", "tbl"]).join(
        _event_page_ids(pages), "page_id", "left_semi"
    )
    first_row = cells.groupBy("page_id", "tbl").agg(F.min("row").alias("row"))
    heads = cells.join(first_row, ["page_id", "tbl", "row"]).filter(F.col("tag") == "th")
    return heads.groupBy("text").agg(F.count_distinct("page_id").alias("n_pages")).select(
        "text", canonical_header(F.col("text")).alias("canonical"), "n_pages"
    )


def pick_results_table(elements: DataFrame) -> DataFrame:
    """Per page, the first wikitable whose th cells include No. and Results: (page_id, tbl)."""
    tables = elements.filter((F.col("kind") == "table") & F.col("cls").contains("wikitable")).select("page_id", "tbl")
    heads = (
        elements.filter((F.col("kind") == "cell") & (F.col("tag") == "th"))
        .join(tables, ["page_id", "tbl"])
        .select("page_id", "tbl", canonical_header(F.col("text")).alias("h"))
    )
    ok = heads.groupBy("page_id", "tbl").agg(
        F.bool_or(F.col("h") == "No.").alias("_no"), F.bool_or(F.col("h") == "Results").alias("_res")
    ).filter(F.col("_no") & F.col("_res"))
    return ok.groupBy("page_id").agg(F.min("tbl").alias("tbl"))


def _results_heading(elements: DataFrame) -> DataFrame:
    """Per page, the position of the first h2 or h3 whose text holds Results: (page_id, _hpos)."""
    heads = elements.filter((F.col("kind") == "h") & F.col("tag").isin("h2", "h3") & F.col("text").contains("Results"))
    return heads.groupBy("page_id").agg(F.min("pos").alias("_hpos"))


def table_behind_heading(elements: DataFrame, reach: int = 15) -> DataFrame:
    """Per page, the first wikitable among the ``reach`` elements that open after the Results heading: (page_id, tbl)."""
    tables = elements.filter((F.col("kind") == "table") & F.array_contains(F.split("cls", r"\s+"), "wikitable"))
    near = tables.join(_results_heading(elements), "page_id").filter((F.col("pos") - F.col("_hpos")).between(1, reach))
    return near.groupBy("page_id").agg(F.min_by("tbl", "pos").alias("tbl"))


def result_table_rows(elements: DataFrame, picked: DataFrame) -> DataFrame:
    """(page_id, no, results, stipulations, times) from each picked table."""
    cells = elements.filter(F.col("kind") == "cell").join(picked, ["page_id", "tbl"]).select(
        "page_id", "row", "col", "text"
    )
    first_row = cells.groupBy("page_id").agg(F.min("row").alias("_first"))
    cells = cells.join(first_row, "page_id")
    header = (
        cells.filter(F.col("row") == F.col("_first"))
        .select("page_id", "col", canonical_header(F.col("text")).alias("name"))
        .filter(F.col("name").isNotNull())
        .groupBy("page_id", "name")
        .agg(F.max("col").alias("col"))
    )
    body = cells.filter(F.col("row") > F.col("_first")).select("page_id", "row", "col", "text")
    rows = body.select("page_id", "row").distinct()
    # Each body row against each named column: a missing cell reads as ''.
    grid = rows.join(header, "page_id").join(body, ["page_id", "row", "col"], "left")
    wide = grid.groupBy("page_id", "row").agg(
        *[F.max(F.when(F.col("name") == n, F.coalesce(F.col("text"), F.lit("")))).alias(n) for n in RESULT_COLUMNS]
    )
    wide = wide.select(
        "page_id", "row", *[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in RESULT_COLUMNS]
    )
    return wide.filter(F.col("`No.`").rlike(r"^[0-9]+$")).select(
        "page_id", "row",
        F.col("`No.`").alias("no"), F.col("Results").alias("results"),
        F.col("Stipulations").alias("stipulations"), F.col("Times").alias("times"),
    )


def result_list_rows(elements: DataFrame, pages_without_table: DataFrame) -> DataFrame:
    """List items under the first Results heading, for pages without a results table."""
    el = elements.join(pages_without_table, "page_id", "left_semi")
    items = el.filter(F.col("kind") == "li").select("page_id", F.col("tbl").alias("lst"), "row", "text")
    lists = el.filter(F.col("kind") == "ul").select("page_id", F.col("tbl").alias("lst"), "pos")
    lists = lists.join(items.select("page_id", "lst").distinct(), ["page_id", "lst"], "left_semi")
    first = lists.join(_results_heading(el), "page_id").filter(F.col("pos") > F.col("_hpos")).groupBy("page_id").agg(
        F.min_by("lst", "pos").alias("lst")
    )
    return items.join(first, ["page_id", "lst"]).select(
        "page_id",
        "row",
        F.col("row").cast("string").alias("no"),
        F.col("text").alias("results"),
        F.lit("").alias("stipulations"),
        F.lit("").alias("times"),
    )


def page_event_labels(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """Event label of each linked fetch: infobox caption, else link title."""
    cap = _infobox_table(elements).select("page_id", "caption")
    j = fetches.join(cap, "page_id", "left")
    event = F.when(non_blank("caption"), F.col("caption")).otherwise(F.col("link_title"))
    return j.select(
        "page_id",
        "caption",
        "link_title",
        event.alias("event"),
        F.regexp_extract(event, r"(\d{4})", 1).try_cast("int").alias("year"),
        F.coalesce(event.rlike(r"\(\d{4}\)"), F.lit(False)).alias("has_year"),
    )


def extract_results_table(elements: DataFrame, fetches: DataFrame) -> DataFrame:
    """Raw result rows of every linked fetch: its results table, else its list."""
    el = elements.join(fetches.select("page_id"), "page_id", "left_semi")
    picked = pick_results_table(el)
    table_rows = result_table_rows(el, picked)
    no_table = fetches.select("page_id").join(picked, "page_id", "left_anti")
    list_rows = result_list_rows(el, no_table)
    labels = page_event_labels(el, fetches).select("page_id", "event")
    rows = table_rows.unionByName(list_rows).join(labels, "page_id")
    return rows.select("page_id", "event", "no", "results", "stipulations", "times")


def results_master(elements: DataFrame, fetches: DataFrame, heading_years: tuple[int, ...] = (1990,)) -> DataFrame:
    """One card per linked fetch: page_id, event, how its results were found, from which table, and its matches.

    Pages of events in ``heading_years`` are first searched for a table close behind the Results heading, whatever its headers.  All
    other pages, and those without such a table, give the first table with results headers, else the list behind the
    heading.  ``found_by`` is heading, headers, list or NULL; a chosen table without valid rows stays chosen.
    """
    el = elements.join(fetches.select("page_id"), "page_id", "left_semi")
    labels = page_event_labels(el, fetches).select("page_id", "event", "year")
    by_heading = table_behind_heading(el.join(labels.filter(F.col("year").isin(*heading_years)), "page_id", "left_semi"))
    by_headers = pick_results_table(el.join(by_heading, "page_id", "left_anti"))
    picked = by_heading.withColumn("_by", F.lit("heading")).unionByName(by_headers.withColumn("_by", F.lit("headers")))
    lists = result_list_rows(el, fetches.select("page_id").join(picked, "page_id", "left_anti"))
    rows = result_table_rows(el, picked.select("page_id", "tbl")).unionByName(lists)
    match = F.struct("no", "results", "stipulations", "times")
    cards = rows.groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("row", match.alias("match")))).alias("_m"))
    found = labels.join(picked, "page_id", "left").join(cards, "page_id", "left")
    none = F.array().cast("array<struct<no:string,results:string,stipulations:string,times:string>>")
    return found.select(
        "page_id", "event", F.coalesce("_by", F.when(F.col("_m").isNotNull(), F.lit("list"))).alias("found_by"),
        F.col("tbl").alias("table_pos"), F.coalesce("_m.match", none).alias("matches"),
    )


def fetch_history(pages: DataFrame) -> DataFrame:
    """Per url: fetches, failures, first and last fetch, distinct successful versions."""
    ok = (F.col("status") == 200) & non_blank("html")
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(~ok).alias("n_failed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count_distinct(F.when(ok, F.md5("html"))).alias("n_versions"),
    )
