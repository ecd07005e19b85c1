"""Line dedup: remove boilerplate lines that stand on many sites.

Every line's hash gets a HyperLogLog sketch of the sites it appears on. Lines
whose estimate is clearly above or below the limit are decided by it; those
near the limit get an exact distinct count. Spread lines are cut from every
document that has other lines too. One made of such lines alone stays as it is:
that is a copy of a whole document, which is for document dedup to settle.

Lines are compared without white space at their ends; blank lines are never
boilerplate. A null site counts as one site of its own. Null texts stay null.
Repeated rows lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursbuch.storage import materialize

ROW_KEY = ["key_a", "key_b"]


def stripped(line: Column | str) -> Column:
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with two hashes that tell rows of different id or text apart, also where ids are null or repeated."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key_a"),
                       F.xxhash64("text", F.length("text"), "doc_id").alias("key_b"))


def line_rows(keyed: DataFrame, site: str) -> DataFrame:
    """A row per line that isn't blank: row key, site hash, place and name (hash) of the line."""
    lines = keyed.select(*ROW_KEY, F.xxhash64(F.col("doc")[site]).alias("site"), F.posexplode(F.split("doc.text", "\n")).alias("at", "line"))
    return (lines.withColumn("line", stripped("line")).where("line != ''")
            .select(*ROW_KEY, "site", "at", F.xxhash64("line").alias("name")))


def spread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """Names of the lines that appear on min_sites sites or more."""
    error = 4 * 1.04 / 2 ** (sketch_bits / 2)
    estimated = materialize(
        lines.groupBy("name").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", sketch_bits).alias("sketch"))
        .where(F.col("n") >= min_sites)
        .select("name", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - error)), "line_sites")
    clear = F.col("sites") > min_sites * (1 + error)
    exact = (lines.join(estimated.where(~clear).select("name"), "name", "left_semi")
             .groupBy("name").agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return estimated.where(clear).select("name").unionByName(exact.select("name"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``n_lines`` and ``n_removed``, which replace columns of that name."""
    keyed = with_row_key(docs)
    lines = line_rows(keyed, site)
    cuts = (lines.join(spread_lines(lines, min_sites), "name", "left_semi")
            .groupBy(*ROW_KEY).agg(F.collect_set("at").alias("cut")))
    parts = F.split("doc.text", "\n")
    written = F.size(F.filter(parts, lambda line: stripped(line) != ""))
    cut = F.col("cut").isNotNull() & (F.size("cut") < written)
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("cut"))
    kept = F.array_join(F.transform(places, lambda at: F.get(parts, at)), "\n")
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return keyed.join(cuts, ROW_KEY, "left").select(
        *[F.when(cut, kept).otherwise(F.col("doc.text")).alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in others],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.when(cut, F.size("cut")).otherwise(0).alias("n_removed"))
