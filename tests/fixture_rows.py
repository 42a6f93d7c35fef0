"""A small invented history: six infobox rows and nine result rows.

All names, places and texts are made up for the tests.  The rows cover
footnotes, day ranges, out-of-range years, header rows, draws, the
"won by" form, hour-long times and a type cut at "for".
"""

import datetime as dt

from pyspark.sql import types as T

INFOBOX_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("event", "date", "city", "venue", "attendance", "buy_rate",
                                                 "promotion")]
    + [T.StructField("page_id", T.LongType()), T.StructField("scraped_at", T.TimestampType())]
)
RESULTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("event", "no", "results", "stipulations", "times")]
    + [T.StructField("page_id", T.LongType()), T.StructField("scraped_at", T.TimestampType())]
)

T0 = dt.datetime(2025, 1, 1)

INFOBOX = [
    ("Gala (1990)", "August 20, 1990", "Dayton , Ohio [ 1 ]", "North Hall [ 2 ]", "12,500 [ 3 ]", "400,000[4]",
     "World Wrestling Federation"),
    ("Gala (1992)", "August 22, 1992 (aired August 24, 1992)", "Leeds, England", "Park Ground",
     "70,000 (disputed) 68,000", "about 300,000", "World Wrestling Entertainment"),
    ("Gala (2020)", "August 16, 2020", "Regina, Saskatchewan, Canada", "Dome", "0 (closed doors)", None, "WWE"),
    ("Gala (2030)", "August 3–4, 2030", "Paris", None, None, None, "WWE"),
    ("Gala (1979)", None, None, None, None, None, None),
    ("Gala (video game)", None, None, None, None, None, None),
]

RESULTS = [
    ("Event", "No.", "Results", "Stipulations", "Times"),
    ("Gala (1990)", "1", "Ann (c) (with Max) defeated Bo by pinfall [ 1 ]", "Singles match for the World Championship",
     "10:30"),
    ("Gala (1990)", "2", "The Owls (Cy, Di, and Ed) defeated Ann and Bo", "Six-man tag team match", "5:00 [ 2 ]"),
    ("Gala (1992)", "1", "Ann vs. Cy ended in a double countout", "Ladder match with Max as special guest referee",
     "20:01"),
    ("Gala (1992)", "2", "Bo won by last eliminating Di", "Battle royal for a title shot", "1:02:33"),
    ("Gala (2020)", "1", "Di defeated Ed", '"Last Word" match for the Open Championship', "0:00"),
    ("Gala (2020)", "2", "Pavs defeated Bo", "Tables, Ladders, and Chairs match", "N/A"),
    ("Gala (2030)", "1", "Ann vs. Bo", "Singles match", None),
    ("Gala (1990)", None, "Ann defeated Cy", "Singles match", "3:00"),
]


def raw_tables(spark, extra_results=()):
    info = spark.createDataFrame(
        [r + (i + 1, T0 + dt.timedelta(hours=i)) for i, r in enumerate(INFOBOX)], INFOBOX_SCHEMA
    )
    rows = list(RESULTS) + list(extra_results)
    res = spark.createDataFrame(
        [r + (100 + i, T0 + dt.timedelta(hours=i)) for i, r in enumerate(rows)], RESULTS_SCHEMA
    )
    return info, res
