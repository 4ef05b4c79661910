"""Benchmark decontamination: find, and take out, passages of test items in training documents.

The hashes of all item windows are broadcast in blocks of bounded size; each
task scans the word windows of its documents against them and compares every
hash hit word by word with the item before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks, written
from tracemetrics.llm.textbytes import ALPHANUMERIC, slices, text_buffer, window_hashes, words

#: Bytes of item text broadcast at once; a larger benchmark is scanned in several passes.
BLOCK_BYTES = 16 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_HITS = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<long>"


def item_windows(items: list[tuple[int, str | None]], window: int) -> dict[int, dict[int, dict[bytes, list[int]]]]:
    """Window length -> hash -> window text -> ids of the items that hold it."""
    found: dict[int, dict[int, dict[bytes, list[int]]]] = {}
    for item, text in items:
        own = _WORD.findall((text or "").encode().lower())
        n = min(window, len(own))
        if n:
            joined = b" ".join(own)
            hashes = window_hashes(words(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]), ALPHANUMERIC).hashes, n)
            for at, value in enumerate(hashes.tolist()):
                ids = found.setdefault(n, {}).setdefault(value, {}).setdefault(b" ".join(own[at:at + n]), [])
                if item not in ids:
                    ids.append(item)
    return found


def _scan(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: (np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))), by_hash) for n, by_hash in windows.value.items()}
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets):
                found = words(data, offsets[a:b + 1], ALPHANUMERIC)
                spans, items = [[] for _ in range(b - a)], [set() for _ in range(b - a)]
                for n, (known, by_hash) in tables.items():
                    hashes = window_hashes(found.hashes, n)
                    near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    for at in np.flatnonzero(known[near] == hashes).tolist():
                        text = int(np.searchsorted(found.first, at, "right")) - 1
                        if at + n > found.first[text + 1]:
                            continue  # it runs into the next text
                        passage = b" ".join(found.data[found.starts[k]:found.ends[k]].tobytes() for k in range(at, at + n)).lower()
                        if ids := by_hash[int(hashes[at])].get(passage):
                            items[text].update(ids)
                            start = at - int(found.first[text])
                            if spans[text] and start <= spans[text][-1]["end"] and start >= spans[text][-1]["start"]:
                                spans[text][-1]["end"] = max(spans[text][-1]["end"], start + n)
                            else:
                                spans[text].append({"start": start, "end": start + n})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(found.first)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                ], ["doc_id", "n_words", "spans", "items"])

    return run


def merged_spans(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    empty = F.array().cast("array<struct<start:long,end:long>>")
    return F.aggregate(F.array_sort(spans), empty, lambda done, x: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1))["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(x))))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case; an item of fewer words is one window. Returns a row per
    document: doc_id, n_words, spans (word positions covered by any item,
    merged, end excluded) and items (ids found, sorted). Null texts have no
    words, items without words never match, an empty benchmark leaves every
    document clean, and repeated items each report their own id. Rows with null or
    repeated ids are judged one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("item is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    # Several blocks each judge every document; a key of its own brings a row's results together again.
    keyed = written(docs.withColumn("row", F.monotonically_increasing_id()), "documents") if parts > 1 else docs.withColumn("row", F.col("doc_id"))
    texts, passes = keyed.select(F.col("row").alias("doc_id"), "text"), []
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        passes.append(in_tasks(texts, _scan(spark.sparkContext.broadcast(item_windows([tuple(r) for r in block], window))), _HITS))
    if parts > 1:
        every = reduce(DataFrame.union, passes).withColumnRenamed("doc_id", "row").groupBy("row").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        passes = [keyed.select("row", "doc_id").join(every, "row").drop("row")]
    return passes[0].withColumn("spans", merged_spans("spans"))


def overlap_report(overlap: DataFrame) -> DataFrame:
    """Counts and a digest of the items for each document of ``benchmark_overlap``."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return overlap.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the words of ``spans`` taken out, each span leaving one space.

    Words and spans are those of ``benchmark_overlap``; what stands between the
    removed words goes too, everything else stays as it is.
    """
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x00-\x2F\x3A-\x60\x7B-\x7F]*{word}|[\x00-\x2F\x3A-\x60\x7B-\x7F]+$"), F.lit(0))
    kept = F.filter(pieces, lambda piece, at: ~F.exists(spans, lambda x: (x["start"] <= at) & (at < x["end"])))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
