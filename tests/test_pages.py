"""Page extraction on small invented pages (all names are made up)."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from cardmart.operators import extraction as ex

SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])
SITE = "https://fanwiki.example/wiki/"

CATEGORY = (
    '<html><body><div class="mw-category"><ul>'
    '<li><a href="/wiki/Gala_(1992)" title="Gala (1992)">Gala (1992)</a></li>'
    '<li><a href="/wiki/Gala_(1992)" title="Gala (1992)">Gala (1992)</a></li>'
    '<li><a href="/wiki/Gala_(1993)" title="Gala (1993)">Gala (1993)</a></li>'
    '<li><a href="/wiki/Gala_(1994)" title="Gala (1994)">Gala (1994)</a></li>'
    '<li><a href="/wiki/Gala_(1995)" title="Gala (1995)">Gala (1995)</a></li>'
    '<li><a href="/wiki/Gala" title="Gala">Gala</a></li>'
    '<li><a href="/wiki/Other_(1992)" title="Other (1992)">Other (1992)</a></li>'
    '</ul></div><a href="/wiki/Gala_(2001)" title="Gala (2001)">outside</a></body></html>'
)

EVENT_1992 = (
    '<script>var s = "<table class=\\"wikitable\\">";</script>'
    '<table class="infobox vevent"><caption>Gala (1992)</caption>'
    '<tr><th>City</th><td><a>Leeds</a>, <a>England</a></td></tr>'
    '<tr><th>Tagline (s)</th><td>Be there</td></tr>'
    '<tr><th>Buy rate</th><td>300,000<sup>[1]</sup></td></tr>'
    '<tr><th>Venue</th><td>Old Hall</td></tr>'
    '<tr><th>Venue</th><td>New Hall</td></tr>'
    '<tr><th colspan="2">Chronology</th></tr></table>'
    '<h2>Results</h2>'
    '<table class="wikitable">'
    '<tr><th>No.</th><th>Results</th><th>Stipulations</th><th>Times<sup>[2]</sup></th></tr>'
    '<tr><th>1<sup>D</sup></th><td>Cy defeated Di</td><td>Singles match</td><td>4:00</td></tr>'
    '<tr><th>2</th><td><a>Ann</a> defeated <a>Bo</a></td><td>Ladder match</td></tr>'
    '<tr><td colspan="4">(c) marks the champion</td></tr></table>'
)

# A list of results and no table; the caption has no year.
EVENT_1993 = (
    '<table class="infobox"><caption>Gala</caption><tr><th>Tagline</th><td></td></tr>'
    '<tr><th>tagline(s)</th><td>Second</td></tr><tr><th>Brands</th><td>Red</td></tr></table>'
    '<h3>Match Results</h3><ul></ul><div><ul><li>Ann defeated Bo</li><li>Cy vs. Di</li></ul></div>'
)

# A matching table with no numbered rows must not fall back to the list; the
# last cell is left unclosed on purpose, as in a truncated page.
EVENT_1994 = (
    '<h2>Results</h2><table class="wikitable"><tr><th>No</th><th>Match results</th></tr>'
    '<tr><td>Pre</td><td>Ed defeated Flo</td></tr></table><ul><li>Ignored</li></ul>'
    '<table class="wikitable"><tr><td>x'
)


@pytest.fixture(scope="module")
def pages(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, SITE + "Category:Gala_events", t, 200, CATEGORY),
        (2, SITE + "Gala_(1992)", t, 200, EVENT_1992),
        (3, SITE + "Gala_(1993)", t, 200, EVENT_1993),
        (4, SITE + "Gala_(1994)", t, 200, EVENT_1994),
        (5, SITE + "Gala_(1995)", t, 404, None),
        (6, SITE + "Gala_(1995)", t, 200, "   "),
        (7, SITE + "Gala_(1995)", t, 200, "no markup here"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine(pages):
    got = {r.page_id: r.reason for r in ex.page_quarantine(pages).collect()}
    assert got == {5: "status", 6: "empty", 7: "unparsed"}
