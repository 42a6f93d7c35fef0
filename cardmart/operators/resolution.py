"""Participant name resolution: which differently written names are one
performer or team.

Names are blocked by their folded form (case, accents, punctuation and
spacing removed), and, for teams written ``Team (members)``, also by the
folded team text alone.  Every name in a block resolves to the block's
most used spelling.  Blocks are small groups of spellings, so no pairs
are formed across the whole name list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .credits import _FLAT_TEAM
from .names import fold


def participant_name_resolution(participants: DataFrame) -> DataFrame:
    """(wrestler_name, resolved_name, block, n_names, n_rows) for every cleaned name.

    ``participants`` has one row per role value (cleaned name) of a staged match.
    """
    counts = participants.groupBy("wrestler_name").agg(F.count(F.lit(1)).alias("n_rows"))
    team = F.when(F.col("wrestler_name").rlike(_FLAT_TEAM), F.regexp_extract("wrestler_name", _FLAT_TEAM, 1))
    keyed = counts.select(
        "wrestler_name", "n_rows",
        F.coalesce(fold(team), fold(F.col("wrestler_name"))).alias("_folded"),
    )
    # A name without letters or digits folds to nothing and stands for itself.
    keyed = keyed.select("wrestler_name", "n_rows", F.when(F.col("_folded") != "", F.col("_folded")).otherwise(F.col("wrestler_name")).alias("block"))
    blocks = keyed.groupBy("block").agg(
        F.max_by("wrestler_name", F.struct("n_rows", F.col("wrestler_name"))).alias("resolved_name"),
        F.count(F.lit(1)).alias("n_names"),
    )
    return keyed.join(blocks, "block").select("wrestler_name", "resolved_name", "block", "n_names", "n_rows")
