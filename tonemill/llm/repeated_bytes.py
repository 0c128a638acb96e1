"""Exact substring deduplication with suffix arrays: remove later copies of long byte strings.

1. Split texts into passages by anchor (see ``window_search``). A window with a unique anchor
   cannot be a duplicate, so most of the corpus needs no sorting.
2. Merge the remaining passages into regions and shard them by their smallest anchor. This tends
   to co-locate duplicates, while hot anchors are salted across many shards.
3. Build a suffix array per shard. Adjacent suffixes with a long enough common prefix are identical
   windows, and all but the earliest are duplicates.
4. The first occurrence in a shard may still duplicate one in another shard. Merge those whose
   anchor occurs elsewhere across shards using binary search.

Hashes only determine where bytes are compared, so collisions affect runtime but not correctness.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.llm.batches import apply_block_udf, map_batches
from tonemill.llm.corpus import Corpus, encode_utf8
from tonemill.llm.spans import merge_spans
from tonemill.llm.window_search import (
    FINDINGS,
    PASSAGES,
    REPEATS,
    find_passages,
    merge_shards,
    search_shards,
)
from tonemill.operators.staging import Stage, join_skewed, staging, stored

MIN_LENGTH = 100
MAX_MIN_LENGTH = 1_000
SHARD_BYTES = 2**19
# Texts are processed in chunks of this many windows to bound memory use on long documents.
STRETCH_WINDOWS = 2**16
# Target bytes per salted partition of an anchor's regions.
PART_BYTES = 2**20
# Target passages per partition of an anchor's windows in the cross-shard merge.
PART_PASSAGES = 4_096


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    The earlier occurrence may be in a preceding document or at a lower offset in the same one.
    Substrings are matched on the original input, may overlap, and never span documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as ``[start, end)`` and the
    ``kept`` bytes for each document. ``kept`` is binary because a span can end mid-character.

    Each row is a document, ordered as in ``Corpus``, so a repeated row counts as a duplicate. Null
    texts are treated as empty, other columns are ignored, and empty input produces no rows.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_MIN_LENGTH:,}")
    corpus = Corpus(documents)
    with staging(corpus.spark, "repeated_bytes") as stage:
        chunks = _split_into_chunks(corpus, min_length)
        regions = _merge_into_regions(
            chunks, _find_shared_passages(chunks, min_length, stage), min_length
        )
        partitioned = regions.repartition("home", "part")
        sorted_regions = partitioned.sortWithinPartitions(
            "home", "part", "key", "start"
        ).drop("home", "part")
        search = partial(search_shards, min_length, shard_bytes, PART_PASSAGES)
        shard_results = stage(map_batches(sorted_regions, search, FINDINGS))

        unresolved = (
            shard_results.filter(F.col("end").isNull())
            .drop("end")
            .repartition("anchor", "part")
        )
        sorted_runs = unresolved.sortWithinPartitions("anchor", "part", "shard")
        cross_shard_spans = map_batches(
            sorted_runs, partial(merge_shards, min_length), REPEATS
        )
        intra_shard_spans = shard_results.filter(F.col("end").isNotNull()).select(
            "key", "start", "end"
        )
        removed_spans = stored(
            merge_spans(intra_shard_spans.union(cross_shard_spans)),
            "repeated_byte_spans",
        )

    texts = corpus.rows.select("key", "doc_id", encode_utf8().alias("data")).join(
        removed_spans, "key", "left"
    )
    spans = F.coalesce("spans", F.array())
    kept_bytes = apply_block_udf(
        lambda: _remove_spans, "binary", F.col("data"), spans["start"], spans["end"]
    )
    return texts.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("covered", F.lit(0)).alias("n_removed"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
    )


def _split_into_chunks(corpus: Corpus, length: int) -> DataFrame:
    """Return overlapping chunks (``key``, ``start``, ``data``) that cover each window exactly once."""
    last_window_start = F.length("data").cast("long") - length
    starts = F.sequence(
        F.lit(0), F.greatest(last_window_start, F.lit(0)), F.lit(STRETCH_WINDOWS)
    )
    exploded = (
        corpus.texts()
        .filter(last_window_start >= 0)
        .withColumn("start", F.explode(starts))
    )
    chunk = _slice_bytes(F.col("start"), F.lit(STRETCH_WINDOWS + length - 1))
    return exploded.select("key", "start", chunk.alias("data"))


def _slice_bytes(offset: Column, count: Column) -> Column:
    return F.col("data").substr((offset + 1).cast("int"), count.cast("int"))


def _find_shared_passages(chunks: DataFrame, length: int, stage: Stage) -> DataFrame:
    """Return passages whose anchor occurs more than once in the corpus, with its ``uses`` count."""
    passages = map_batches(chunks, partial(find_passages, length), PASSAGES)
    anchor_counts = passages.groupBy("anchor").agg(F.count("*").alias("uses"))
    shared_anchors = stage(anchor_counts.filter("uses > 1"))
    return stage(join_skewed(passages, shared_anchors, ["anchor"], frequency="uses"))


def _merge_into_regions(
    chunks: DataFrame, passages: DataFrame, length: int
) -> DataFrame:
    """Merge adjacent passages in each chunk into regions, adding their bytes and partition keys."""
    start = F.col("start")
    end = F.col("start") + F.col("windows")
    with_chunk = passages.withColumn("stretch", start - start % STRETCH_WINDOWS)
    window_spec = Window.partitionBy("key", "stretch").orderBy("start")
    region_start = F.when(~F.lag(end).over(window_spec).eqNullSafe(start), start)
    with_region = with_chunk.withColumn("opens", region_start).withColumn(
        "region", F.max("opens").over(window_spec)
    )
    passage = F.struct("start", "windows", "anchor", "uses")
    regions = with_region.groupBy("key", "stretch", "region").agg(
        (F.sum("windows") + length - 1).alias("size"),
        F.min("anchor").alias("home"),
        F.min_by("uses", "anchor").alias("uses"),
        F.sort_array(F.collect_list(passage)).alias("passages"),
    )
    with_data = regions.join(
        chunks.withColumnRenamed("start", "stretch"), ["key", "stretch"]
    )
    n_salt_buckets = F.ceil(F.col("uses") * F.col("size") / PART_BYTES)
    return with_data.select(
        "home",
        F.pmod(F.xxhash64("key", "region"), n_salt_buckets).alias("part"),
        "key",
        F.col("region").alias("start"),
        _slice_bytes(F.col("region") - F.col("stretch"), F.col("size")).alias("data"),
        "passages",
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept_bytes = (
        b"".join(
            text[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
        )
        for text, span_starts, span_ends in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
    )
    return pa.array(kept_bytes, pa.binary())
