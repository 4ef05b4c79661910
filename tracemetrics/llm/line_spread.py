"""Cross-site boilerplate: lines that stand on many distinct sites.

A HyperLogLog sketch of sites per line hash gives each line's spread in one
mergeable aggregation. Only lines whose estimate lies near the threshold are
counted exactly. A boilerplate line stays once, in the document with the
smallest id that has it, and leaves all others.

Very short lines ("Yes.", "References", "}") reach many sites by chance, the
more the larger the corpus. They are counted together with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import written

#: Sketches have 2**SKETCH_BITS registers: a standard error of about 6.5 per cent.
SKETCH_BITS = 8
#: Estimates within this share of the threshold are replaced by exact counts (over four standard errors).
NEAR = 0.3
#: A line of one word, or of fewer characters than this, is very short.
SHORT = 12
#: Lines before and after a very short one among which its neighbours are sought.
REACH = 8


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    """A line without outer white space."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _is_short(bare: Column) -> Column:
    return (F.length(bare) < SHORT) | ~F.contains(bare, F.lit(" "))


def _line_keys(lines: Column, line: Column, at: Column) -> Column:
    """Hashes under which the line at place ``at`` of ``lines`` is counted; none for a blank one.

    A very short line has up to three: with what stands before it, after it, and
    on both sides. A side is the nearest line with a letter or digit, and the
    next one too where that is very short as well.
    """
    bare = _bare(line)
    worded = lambda some: F.filter(F.transform(some, _bare), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    first = F.greatest(at - REACH, F.lit(0))
    before = worded(F.reverse(F.slice(lines, first + 1, at - first)))
    after = worded(F.slice(lines, at + 2, F.lit(REACH)))
    side = lambda near: F.when(~_is_short(F.get(near, F.lit(0))), F.slice(near, 1, 1)).when(F.size(near) > 1, F.slice(near, 1, 2))
    both = F.when((F.size(before) > 0) & (F.size(after) > 0), F.concat(F.slice(before, 1, 1), F.slice(after, 1, 1)))
    joint = F.array(*(F.when(near.isNotNull(), F.xxhash64(F.lit(k), bare, near)) for k, near in enumerate((side(before), side(after), both))))
    return F.when(bare == "", F.array().cast("array<bigint>")).when(_is_short(bare), F.array_compact(joint)).otherwise(F.array(F.xxhash64(bare)))


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Each document's distinct lines as hashes, very short ones with their neighbours: (doc_id, site, lines)."""
    split = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(site_col).cast("string").alias("site"), _lines(F.col(text_col)).alias("lines"))
    keys = F.transform("lines", lambda line, at: _line_keys(F.col("lines"), line, at))
    return split.select("doc_id", "site", F.array_distinct(F.flatten(keys)).alias("lines"))


def boilerplate_lines(hashed: DataFrame, sites: int) -> DataFrame:
    """Lines of ``line_hashes`` found on at least ``sites`` distinct sites: (line, first_doc).

    Rows without a site count for no site. Blank lines are never boilerplate,
    very short ones only beside neighbours that they have on as many sites.
    """
    lines = hashed.select("doc_id", "site", F.explode("lines").alias("line"))
    spread = written(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
                     .where(F.col("sites") >= sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= sites * (1 + NEAR)).select("line", "first_doc")
    exact = (lines.join(near, "line").groupBy("line", "site").agg(F.first("first_doc").alias("first_doc"))
             .groupBy("line").agg(F.count("site").alias("sites"), F.first("first_doc").alias("first_doc")).where(F.col("sites") >= sites))
    return spread.where(F.col("sites") > sites * (1 + NEAR)).select("line", "first_doc").union(exact.select("line", "first_doc"))


def without_boilerplate(docs: DataFrame, sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines taken out, and the columns n_lines and n_removed.

    All other columns and rows stay, also documents that end up empty. A null
    text stays null with no lines; lines that repeat within one document are
    treated alike; ids should be unique (rows with equal ids lose the same lines).
    """
    hashed = written(line_hashes(docs, id_col, text_col, site_col), "line-hashes")
    common = written(boilerplate_lines(hashed, sites), "boilerplate")
    own = hashed.select(F.col("doc_id").alias("_doc"), F.explode("lines").alias("line"))
    taken = own.join(common, "line").where("_doc <> first_doc").groupBy("_doc").agg(F.collect_set("line").alias("_taken"))
    joined = docs.join(taken, F.col(id_col).cast("long") == F.col("_doc"), "left").withColumn("_lines", _lines(F.col(text_col)))
    kept = F.filter("_lines", lambda line, at: ~F.exists(_line_keys(F.col("_lines"), line, at), lambda key: F.array_contains("_taken", key)))
    before = F.when(F.col(text_col).isNull(), 0).otherwise(F.size("_lines"))
    result = joined.withColumn("_kept", F.when(F.col("_taken").isNotNull(), kept)).withColumn("n_lines", before.cast("long"))
    return (result.withColumn("n_removed", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
            .withColumn(text_col, F.when(F.col("_kept").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")))
            .drop("_doc", "_taken", "_lines", "_kept"))
