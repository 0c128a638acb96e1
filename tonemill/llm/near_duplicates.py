"""Near-duplicate clustering with HyperMinHash LSH, verified by exact Jaccard similarity.

1. Sketch every document. Collapse documents with identical shingle sets into the earliest one.
2. Assign sketches that match on a band of registers to the same LSH bucket.
3. Compare each bucket member with the bucket's first member. This takes linear time and
   connects most of a large cluster of near-duplicates.
4. In buckets that still span several clusters, compare the members outside the largest cluster
   with all members of other clusters, so no candidate is skipped regardless of bucket size. In
   oversized buckets of templated texts, an exact upper bound prunes pairs first.

Comparisons run in tiles of bounded size. Each tile estimates similarity from the sketches, fetches
only the candidate texts, and emits only the edges that merge two clusters. Documents that share a
bucket are materialized once, so comparisons never rescan the full corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tonemill.llm.batches import (
    apply_block_udf,
    sizes_to_offsets,
    flatten,
    list_array,
    map_batches,
    rebatch,
)
from tonemill.llm.components import connected_components, map_to_roots
from tonemill.llm.corpus import Corpus
from tonemill.llm.hyperminhash import (
    BUCKETS,
    REGISTER_DTYPE,
    band_hashes,
    estimate_jaccard,
    compute_registers,
    shingle_sets,
)
from tonemill.operators.staging import (
    Stage,
    broadcast_if_fits,
    join_skewed,
    staging,
    stored,
)

# Maximum LSH false negative rate for a pair at the threshold; far lower for more similar pairs.
MAX_MISS_CHANCE = 1e-5
# Prune a pair only if its estimate is below the threshold by more than MARGIN_ERRORS standard
# errors, capped at MAX_MARGIN.
MARGIN_ERRORS, MAX_MARGIN = 5.5, 0.3
# Target block size in documents, or in shingles for long documents. A tile compares two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 500, 500_000

_TILE = ("group", "low_block", "high_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and minimum Jaccard similarity, in percent, for near-duplicates."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.min_percent <= 100:
            raise ValueError("a shingle needs a word, and min_percent is from 5 to 100")

    @property
    def band_size(self) -> int:
        """The largest number of registers per band that satisfies ``MAX_MISS_CHANCE``."""
        return max(
            size
            for size in range(1, BUCKETS + 1)
            if (1 - (self.min_percent / 100) ** size) ** (BUCKETS // size)
            <= MAX_MISS_CHANCE
        )


class NearDuplicates:
    """Clusters ``documents`` into connected components of near-duplicate texts.

    Each row is a document, ordered as in ``Corpus``. The first document in each cluster is kept,
    so duplicate rows are reduced to one. Null texts and texts without words have no shingles and
    never match. Other columns do not affect clustering, and empty input produces empty results.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._corpus = corpus = Corpus(documents)
        with staging(corpus.spark, "near_duplicates") as stage:
            schema = "key long, n_shingles long, digest binary, registers binary"
            sketches = stage(
                map_batches(
                    corpus.texts(), partial(_compute_sketches, similarity), schema
                )
            )
            duplicates = _find_identical_shingle_sets(sketches, stage)
            duplicate_keys = broadcast_if_fits(duplicates.select("key"))
            unique_sketches = sketches.filter("n_shingles > 0").join(
                duplicate_keys, "key", "left_anti"
            )
            edge_finder = _EdgeFinder(
                corpus.texts(), unique_sketches.drop("digest"), similarity, stage
            )
            roots = connected_components(
                edge_finder.links().union(duplicates), stage
            ).toDF("key", "root")
            labelled = sketches.select("key", "n_shingles").join(roots, "key", "left")
            self._labels = stored(
                labelled.withColumn("root", F.coalesce("root", "key")), "groups"
            )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

        ``component_id`` is the ID of the cluster's first document, which is flagged as ``kept``.
        """
        with_ids = self._corpus.with_id_of(self._labels, "key", "doc_id")
        with_ids = self._corpus.with_id_of(with_ids, "root", "component_id")
        is_kept = (F.col("key") == F.col("root")).alias("kept")
        return with_ids.select("doc_id", "n_shingles", "component_id", is_kept)

    def kept_documents(self) -> DataFrame:
        """Return the first row of each cluster, unchanged."""
        duplicate_keys = broadcast_if_fits(
            self._labels.filter("key != root").select("key")
        )
        return self._corpus.restore(
            self._corpus.rows.join(duplicate_keys, "key", "left_anti")
        )


def _find_identical_shingle_sets(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Map each duplicate's ``key`` to the ``first`` key with the same shingle set."""
    digests = sketches.filter("n_shingles > 0").select("key", "digest")
    return stage(
        _shared(digests, "digest", stage).filter("key != first").select("key", "first")
    )


def _shared(rows: DataFrame, column: str, stage: Stage) -> DataFrame:
    """Return rows with a non-unique ``column`` value, adding its ``first`` key and ``uses`` count."""
    value_counts = rows.groupBy(column).agg(
        F.min("key").alias("first"), F.count("*").alias("uses")
    )
    return join_skewed(
        rows, stage(value_counts.filter("uses > 1")), [column], frequency="uses"
    )


class _EdgeFinder:
    """Finds enough edges between the documents in ``sketches`` to connect all near-duplicates."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        stage: Stage,
    ):
        self._similarity = similarity
        self._stage = stage
        schema = "key long, n_shingles long, bands array<long>"
        banded = map_batches(sketches, partial(_compute_lsh_bands, similarity), schema)
        bands = stage(
            banded.select("key", "n_shingles", F.explode("bands").alias("bucket"))
        )
        self._members = stage(_shared(bands, "bucket", stage))
        candidate_keys = broadcast_if_fits(
            stage(self._members.select("key").distinct())
        )
        self._sketches = stage(sketches.join(candidate_keys, "key", "left_semi"))
        self._texts = stage(texts.join(candidate_keys, "key", "left_semi"))

    def links(self) -> DataFrame:
        stage = self._stage
        members = self._members.withColumn("label", F.col("key"))
        member_columns = ("key", "label", "n_shingles")

        star_groups = members.selectExpr(
            "first AS group", "key = first AS side", *member_columns
        ).distinct()
        roots = connected_components(
            self._compare(stage(star_groups), in_buckets=False), stage
        )

        relabelled = map_to_roots(
            members.filter("key != first AND uses > 2"), "label", roots
        )
        remaining = stage(
            relabelled.selectExpr("bucket AS group", "label AS side", *member_columns)
        )
        return roots.union(
            self._compare(self._with_crowds_thinned(remaining), in_buckets=True)
        )

    def _with_crowds_thinned(self, members: DataFrame) -> DataFrame:
        """Prune comparisons in oversized groups using shingles exclusive to a single member.

        A text with ``s`` shared and ``u`` exclusive shingles has a Jaccard similarity of at most
        ``s / (s + u)`` with any other text in these groups. Texts with ``s / (s + 2 u)`` below the
        threshold cannot match each other, so they are assigned the same ``side``.
        """
        stage, similarity = self._stage, self._similarity
        side_counts = members.groupBy("group").agg(
            F.count_distinct("side").alias("sides")
        )
        oversized_groups = stage(side_counts.filter(F.col("sides") > BLOCK_DOCUMENTS))
        if oversized_groups.isEmpty():
            return members
        flagged = join_skewed(members, oversized_groups, ["group"], "left")
        keys = broadcast_if_fits(
            flagged.filter(F.isnotnull("sides")).select("key").distinct()
        )
        exclusive_counts = stage(
            _count_exclusive_shingles(
                self._texts.join(keys, "key", "left_semi"), similarity
            )
        )

        n_exclusive = F.coalesce(F.when(F.isnotnull("sides"), F.col("own")), F.lit(0))
        n_shingles = F.col("n_shingles")
        slack = 100 * (n_shingles - n_exclusive) - similarity.min_percent * n_shingles
        is_dissimilar = slack < similarity.min_percent * n_exclusive
        side = F.array(
            is_dissimilar.cast("long"),
            F.when(is_dissimilar, 0).otherwise(F.col("side")),
        )
        pruned = (
            flagged.join(exclusive_counts, "key", "left")
            .filter(slack >= 0)
            .withColumn("side", side)
        )
        return stage(pruned.select(*members.columns))

    def _compare(self, members: DataFrame, in_buckets: bool) -> DataFrame:
        """Return label edges for near-duplicates with the same ``group`` but a different ``side``."""
        stage, similarity = self._stage, self._similarity

        def filter_candidates(tile: pa.Table) -> pa.Table:
            return tile.take(
                np.union1d(*_find_candidate_pairs(tile, similarity, in_buckets))
            )

        def verify_candidates(tile: pa.Table) -> pa.Table:
            return _build_verified_edges(
                tile, *_find_candidate_pairs(tile, similarity, in_buckets), similarity
            )

        with_sketches = _attach(stage(self._tiles(members)), self._sketches)
        candidates = stage(
            with_sketches.groupBy(*_TILE).applyInArrow(
                filter_candidates, with_sketches.schema
            )
        )
        with_texts = _attach(candidates, self._texts)
        return stage(
            with_texts.groupBy(*_TILE).applyInArrow(
                verify_candidates, "one long, other long"
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group into blocks and replicate members to the tiles that need them.

        Members outside a group's largest side are its probes. Every cross-side pair includes a
        probe, so only blocks that contain probes are paired with other blocks.
        """
        weight = F.greatest(
            F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
        )
        side_loads = members.groupBy("group", "side").agg(
            F.sum(F.least(weight, F.lit(1))).alias("load")
        )
        group_stats = side_loads.groupBy("group").agg(
            F.count("*").alias("sides"),
            F.max_by("side", "load").alias("largest"),
            F.ceil(F.sum("load")).alias("blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("probe_blocks"),
        )
        with_stats = join_skewed(
            members, self._stage(group_stats.filter("sides > 1")), ["group"]
        )
        is_probe = F.col("side") != F.col("largest")
        n_blocks = F.when(is_probe, F.col("probe_blocks")).otherwise(F.col("blocks"))
        n_paired_blocks = F.when(is_probe, F.col("blocks")).otherwise(
            F.col("probe_blocks")
        )
        replicated = with_stats.select(
            "group",
            "key",
            "label",
            is_probe.alias("is_probe"),
            F.pmod(F.xxhash64("key"), n_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
        )
        tile_columns = {
            "low_block": F.least("block", "met"),
            "high_block": F.greatest("block", "met"),
        }
        return replicated.withColumns(tile_columns).drop("met")


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count, as ``own`` per ``key``, the shingles that occur in no other row of ``texts``."""
    shingle_hashes = apply_block_udf(
        lambda: partial(_shingle_lists, similarity), "array<long>", F.col("data")
    )
    shingles = texts.select("key", F.explode_outer(shingle_hashes).alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("key").alias("key"), F.count("*").alias("uses")
    )
    return (
        shingle_counts.filter("uses = 1").groupBy("key").agg(F.count("*").alias("own"))
    )


def _attach(members: DataFrame, by_key: DataFrame) -> DataFrame:
    """Join a wide table on ``key``, prefiltering it to reduce the shuffle where possible."""
    filtered = by_key.join(
        broadcast_if_fits(members.select("key").distinct()), "key", "left_semi"
    )
    return members.join(filtered.hint("merge"), "key")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in rebatch([batch], "data"):
            hash_sets = shingle_sets(block["data"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_shingles": [len(hashes) for hashes in hash_sets],
                    "digest": [xxh3_128_digest(hashes) for hashes in hash_sets],
                    "registers": [
                        row.tobytes() for row in compute_registers(hash_sets)
                    ],
                }
            )


def _shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hash_sets = shingle_sets(texts, similarity.shingle_words)
    return list_array(
        np.concatenate(hash_sets).view(np.int64),
        sizes_to_offsets(list(map(len, hash_sets))),
    )


def _unpack_registers(sketches: pa.RecordBatch) -> np.ndarray:
    return flatten(sketches["registers"])[0].view(REGISTER_DTYPE).reshape(-1, BUCKETS)


def _compute_lsh_bands(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, "registers"):
        hashes = band_hashes(_unpack_registers(block), similarity.band_size).view(
            np.int64
        )
        bands = list_array(hashes.ravel(), hashes.shape[1] * np.arange(len(block) + 1))
        yield block.select(["key", "n_shingles"]).append_column("bands", bands)


def _find_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig, in_buckets: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs that pass the size and sketch filters, most similar first."""
    (batch,) = tile.combine_chunks().to_batches()
    keys, labels, blocks, sizes, is_probe = (
        np.asarray(batch[name])
        for name in ("key", "label", "block", "n_shingles", "is_probe")
    )
    probes = np.flatnonzero(is_probe)
    probes_2d = probes[:, None]
    is_candidate = (labels[probes_2d] != labels) & (
        ~is_probe | (keys[probes_2d] < keys)
    )
    if batch["low_block"][0] != batch["high_block"][0]:
        is_candidate &= blocks[probes_2d] != blocks
    min_size = np.minimum(sizes[probes_2d], sizes)
    max_size = np.maximum(sizes[probes_2d], sizes)
    is_candidate &= 100 * min_size >= similarity.min_percent * max_size
    if not is_candidate.any():
        return probes[:0], probes[:0]

    registers = _unpack_registers(batch)
    threshold = similarity.min_percent / 100
    estimate, n_used_registers = estimate_jaccard(
        registers[probes], sizes[probes], registers, sizes
    )
    margin = np.minimum(
        MARGIN_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used_registers),
        MAX_MARGIN,
    )
    candidates = np.nonzero(is_candidate & (estimate >= threshold - margin))
    order = np.argsort(-estimate[candidates])
    left = probes[candidates[0][order]]
    right = candidates[1][order]
    if in_buckets and len(left):
        # A pair can collide in several buckets; verify it only in the first.
        bands = band_hashes(registers, similarity.band_size).view(np.int64).T
        for band in bands[: np.argmax(bands[:, 0] == batch["group"][0].as_py())]:
            differs = band[left] != band[right]
            left, right = left[differs], right[differs]
    return left, right


def _build_verified_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    """Verify pairs and build a spanning forest over their labels, skipping already connected pairs."""
    hash_sets = [
        hashes
        for block in rebatch(tile.select(["data"]).to_batches(), "data")
        for hashes in shingle_sets(block["data"], similarity.shingle_words)
    ]
    labels = tile["label"].to_numpy().copy()
    edges = []
    for i, j in zip(left.tolist(), right.tolist()):
        if labels[i] != labels[j] and _meets_jaccard_threshold(
            hash_sets[i], hash_sets[j], similarity
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            edges.append((min_label, max_label))
            labels[labels == max_label] = min_label
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> bool:
    n_shared = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * n_shared >= similarity.min_percent * (
        len(left) + len(right) - n_shared
    )
