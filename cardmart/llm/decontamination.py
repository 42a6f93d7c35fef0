"""Benchmark leaks found by templates, also when numbers, names or units were exchanged.

Numbers, names and units become typed placeholders.  Windows of the resulting templates are
hashed and joined with those of the benchmark.  Where enough of an item matches, the
values behind the placeholders are compared, unless the literal words suffice: a re-parameterised
question replaces most values by the same other one throughout, while a chance match of placeholders doesn't.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units of measurement that become a placeholder.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees"
).split()

_PART = r"\p{L}\p{M}\p{N}"
#: Benchmarks with more windows than this are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


_REST = rf"[{_PART}]*+(?:(?<=\p{{N}})[.,](?=\p{{N}})[{_PART}]++)*+"
_TOKEN = rf"\p{{Lu}}{_REST}(?:\s+\p{{Lu}}{_REST})*+|[{_PART}]{_REST}"


def word_array(text: Column) -> Column:
    """The words of a text.  A number with its separators is one, and so is a run of capitalised words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))


def template_array(text: Column, opening: str = "1") -> Column:
    """The words of a text in lower case, with numbers as 0, names as 1 and units as 2.

    There are as many as in word_array.  A name is a run of capitalised words, also where a sentence begins; there it becomes ``opening``.
    """
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{N}+(?:[.,]\p{N}+)*+", "0")
    names = F.regexp_replace(numbers, rf"(?<![{_PART}])\p{{Lu}}[{_PART}]*+(?:\s+\p{{Lu}}[{_PART}]*+)*+", "1")
    if opening != "1":
        names = F.regexp_replace(names, rf"(?<![\p{{L}}\p{{M}}\p{{N}},;]\s)(?<![{_PART}])1(?![{_PART}])", opening)
    units = F.regexp_replace(F.lower(names), f"(?<![{_PART}])({'|'.join(UNITS)})(?![{_PART}])", "2")
    return F.array_remove(F.split(units, f"[^{_PART}]+"), "")


def template_windows(rows: DataFrame, key: str, size: int, shorter: list[int] | None = None) -> DataFrame:
    """Per window of ``size`` template words: key, place and hash.  A shorter text is one window; a wordless one has none.

    Windows of the ``shorter`` sizes are added.
    """
    words = rows.select(key, template_array(F.col("text")).alias("words")).filter(F.size("words") > 0)

    def windows(n: int) -> DataFrame:
        places = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return words.select(key, F.posexplode(F.transform(places, lambda i: F.xxhash64(F.slice("words", i + 1, n)))).alias("place", "hash"))

    return reduce(DataFrame.union, map(windows, [size, *(shorter or [])]))


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, with a space around each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), f"[^{_PART}]+", " ")), F.lit(" "))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.4) -> DataFrame:
    """Per leaked benchmark item and document: doc_id, item_id, share, slots and changed_slots.

    ``share`` is that of the item's template windows found in the document, ``least_share`` or
    more.  ``slots`` counts the distinct values behind the placeholders of its longest match and ``changed_slots`` those with another value in the document.
    An item shorter than the window is found where it stands word for word.  Null, empty and wordless
    texts and rows without id match nothing; rows that share an id count as one.  Other columns are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", "text").dropDuplicates(["item_id"])
    # Texts in lower case have no names, so each item is also looked for in that form.
    forms = F.posexplode(F.array_distinct(F.array("text", F.lower("text")))).alias("form", "text")
    items = items.select("item_id", forms).select(F.struct("item_id", "form").alias("item_id"), "text")
    length = F.size(template_array(F.col("text")))
    shorter = [r[0] for r in items.select(length.alias("n")).filter(F.col("n").between(1, window - 1)).distinct().collect()]
    windows = template_windows(items, "item_id", window)
    known = windows.withColumnRenamed("place", "item_place")
    if windows.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    matches = template_windows(texts, "doc_id", window, shorter).join(known, "hash")
    by_shift = matches.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("places"))
    by_item = by_shift.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("shift", "places"), F.struct(F.size("places"), -F.col("shift"))).alias("best"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("found")
    )
    parts = items.select("item_id", word_array(F.col("text")).alias("item_words"), template_array(F.col("text"), "3").alias("item_template"), plain_words(F.col("text")).alias("item_plain"))
    share = F.size("found") / F.greatest(F.size("item_words") - window + 1, F.lit(1))
    likely = by_item.join(parts, "item_id").withColumn("share", share).filter(F.col("share") >= least_share)

    # Values are compared within matching windows only: behind an added or left-out word the places no longer agree.
    covered = F.array_distinct(F.flatten(F.transform("best.places", lambda p: F.sequence(p, p + window - 1))))
    matched = F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p, p + window - 1))))
    literal = F.size(F.filter(matched, lambda i: ~F.get("item_template", i).rlike("[0123]"))) / F.size("item_template")
    placed = likely.join(texts, "doc_id").select(
        "doc_id", "item_id", "share", literal.alias("literal"), F.size("item_template").alias("length"), plain_words(F.col("text")).contains(F.col("item_plain")).alias("whole"), "best.shift", covered.alias("covered"), "item_words", "item_template", word_array(F.col("text")).alias("words")
    )
    slot_places = F.filter("covered", lambda i: F.get("item_template", i).rlike("[0123]"))
    both = F.transform(slot_places, lambda i: F.struct(F.get("item_words", i).alias("item"), F.get("words", i + F.col("shift")).alias("doc"), (F.get("item_template", i) == "3").alias("opens")))
    # A word that begins a sentence may be no name: it counts only where it was exchanged.
    both = F.transform(F.filter(both, lambda x: ~x["opens"] | (x["item"] != x["doc"])), lambda x: F.struct(x["item"].alias("item"), x["doc"].alias("doc")))
    values = placed.select("doc_id", "item_id", "share", "literal", "length", "whole", F.array_distinct(both).alias("values"))
    slots = F.size(F.array_distinct(F.col("values.item")))
    changed = F.size(F.filter("values", lambda x: x["item"] != x["doc"]))
    pairs = F.col("values")
    steady = F.size(F.filter(F.array_distinct(F.col("values.item")), lambda v: F.size(F.filter(pairs, lambda x: x["item"] == v)) == 1))
    sure = values.filter((F.col("literal") >= least_share) | (2 * steady >= slots))
    # A few words with placeholders say little, so an item shorter than the window must stand there word for word.
    sure = sure.filter((F.col("length") >= window) | F.col("whole"))
    best = F.max(F.struct("share", (-changed).alias("same"), slots.alias("slots"))).alias("best")
    found = sure.groupBy("doc_id", F.col("item_id.item_id").alias("item_id")).agg(best)
    return found.select("doc_id", "item_id", "best.share", "best.slots", (-F.col("best.same")).alias("changed_slots"))
