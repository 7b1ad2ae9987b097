"""Finding the known supplier that a misspelt name most likely means.

Names are compared by edit distance. Computing it for every pair would grow
with the square of the suppliers, so pairs are first found through shared
character pairs. One edit changes at most two of them, so two names within
``percent`` per cent of edits have most in common, and of the rarest
``2 * percent`` per cent of each name's character pairs at least one is shared
(the prefix filter of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). No name within the limit is missed.

The more names are known, the more are within the limit, but also the closer is
the closest. So one edit is tried first, then two, four and so on, and only
names without a known one so far go on. Fewer edits need fewer and rarer
character pairs in common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomill.operators.clusters import normalised_name
from pomill.session import fresh_dir

#: Edits allowed, in per cent of the longer name's characters.
EDIT_PERCENT = 25

# Marks around a name, so that its first and last character form pairs too.
_START, _END = "\x02", "\x03"


def _numbered_pairs(form: Column) -> Column:
    """The character pairs of a name, each with how often it has come so far, so that repeats count."""
    marked = F.concat(F.lit(_START), form, F.lit(_END))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(form) + 1), lambda i: F.substring(marked, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda x: x == pair)).cast("string")))


def _ranked(forms: DataFrame, frequency: DataFrame, percent: int) -> DataFrame:
    """``form, token, place`` for the rarest character pairs of each name, as many as two names in reach must share one of."""
    tokens = forms.select("form", F.explode(_numbered_pairs(F.col("form"))).alias("token")).join(frequency, "token", "left")
    place = F.row_number().over(Window.partitionBy("form").orderBy(F.coalesce("n_names", F.lit(0)), "token"))
    wanted = F.floor(F.char_length("form") * (2 * percent) / 100) + 1
    return tokens.withColumn("place", place).where(F.col("place") <= wanted).select("form", "token", "place")


def _stored(df: DataFrame, part: str) -> DataFrame:
    path = f"{fresh_dir(df.sparkSession, 'closest_names')}/{part}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _within(left: DataFrame, right: DataFrame, edits: int, percent: int) -> DataFrame:
    """``form, known_form, edits`` of all names at most ``edits`` and ``percent`` per cent apart."""
    longer = F.greatest(F.char_length("form"), F.char_length("known_form"))
    apart = F.abs(F.char_length("form") - F.char_length("known_form"))
    # Comparing takes long for the few bytes there are, so the number of tasks is set and not left to their size.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = lambda tokens: tokens.where(F.col("place") <= 2 * edits + 1).drop("place").repartition(tasks, "token")
    met = near(left).join(near(right), "token").where((apart <= edits) & (apart * 100 <= longer * percent))
    judged = met.withColumn("edits", F.levenshtein("form", "known_form", edits).cast("bigint"))
    return judged.where((F.col("edits") >= 0) & (F.col("edits") * 100 <= longer * percent)).select("form", "known_form", "edits")


def closest_names(forms: DataFrame, known: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """For each ``form`` with a known one in reach: ``form, edits, supplier_id, known_name`` of the closest.

    ``known`` has ``form, supplier_id, known_name``, each form once. Ties go to
    the smallest supplier id.
    """
    if not 0 <= percent <= 50:
        raise ValueError("percent must lie between 0 and 50, or names in reach need not share anything")
    known = _stored(known, "known")
    frequency = known.select(F.explode(_numbered_pairs(F.col("form"))).alias("token")).groupBy("token").agg(F.count("*").alias("n_names"))
    left = _stored(_ranked(forms, frequency, percent), "asked")
    right = _stored(_ranked(known, frequency, percent).withColumnRenamed("form", "known_form"), "known_pairs")
    # The longer of two names in reach has at most this many characters for each of the shorter one's.
    most = (left.agg(F.max(F.char_length("form"))).first()[0] or 0) * percent // (100 - percent)
    found, edits = [], 1
    while True:
        near = _within(left, right, edits, percent).join(known.withColumnRenamed("form", "known_form"), "known_form")
        best = near.groupBy("form").agg(F.min(F.struct("edits", "supplier_id", "known_name")).alias("best"))
        found.append(_stored(best.select("form", "best.*"), f"within_{edits}"))
        if edits >= most:
            return reduce(DataFrame.unionByName, found)
        left = left.join(found[-1], "form", "left_anti")
        edits *= 2


def match_supplier_names(stg: DataFrame, suppliers: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Every supplier name of the extract that no known supplier has exactly, with the known one closest to it.

    Case and surplus spaces count as no edit. NULL and blank names are left
    out; a name without a known one in reach has NULLs.
    """
    names = stg.where(F.trim("supplier_name") != "").groupBy("supplier_name").agg(F.count("*").alias("n_rows"))
    unknown = names.join(suppliers.select("supplier_name"), "supplier_name", "left_anti").withColumn("form", normalised_name())
    known = (
        suppliers.withColumn("form", normalised_name())
        .where("form != ''")
        .groupBy("form")
        .agg(F.min(F.struct("supplier_id", F.col("supplier_name").alias("known_name"))).alias("first"))
        .select("form", "first.*")
    )
    closest = closest_names(unknown.select("form").distinct(), known, percent)
    return unknown.join(closest, "form", "left").select("supplier_name", "n_rows", "supplier_id", "known_name", "edits")
