"""Store a corpus as a single sequence of token ids, with one wavelet matrix per shard.

Each shard is a compressed, single-row Parquet file containing its bit planes, their rank directory,
and its document ids and boundaries. Spark writes and commits the files, so task retries leave no
partial or duplicate output. A small companion table records each shard's global start offset.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonemill.llm.batches import binary_array, flatten, map_batches, rebatch
from tonemill.llm.corpus import Corpus, encode_utf8
from tonemill.llm.fragments import BLOCK_BYTES, TOKEN_ID_DTYPE, FragmentEncoder
from tonemill.llm.wavelet import WaveletMatrix
from tonemill.operators.ordering import OrderedGroups
from tonemill.operators.staging import broadcast_if_fits, join_skewed

SHARD_TOKENS = 2**21
# Bucketing positions into pages turns the position-to-shard range join into an equi-join.
PAGE_TOKENS = 2**20

_MATRIX = ("planes", "directory", "length")


class TokenStore:
    """A tokenized corpus stored in ``folder``. Positions are zero-based across all documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.parquet(f"{folder}/shards")
        self._starts = spark.read.parquet(f"{folder}/starts")
        self._id_type = self._shards.schema[
            "doc_ids"
        ].dataType.elementType.simpleString()

    @classmethod
    def write(
        cls,
        documents_df: DataFrame,
        folder: str,
        tokenizer_path: str | PathLike,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each text in full, append ``end_id``, and write the ids in ``doc_id`` order.

        ``tokenizer_path`` is a local ``tokenizers`` file with a byte-level vocabulary. Special
        token strings are encoded as ordinary text. ``folder`` must not already contain a store.

        Each row is one document, ordered as in ``Corpus``; other columns are ignored. Null or
        empty text produces only the end id, a document longer than ``shard_tokens`` gets its own
        shard, and empty input produces an empty store.
        """
        definition = _read_tokenizer_definition(tokenizer_path)
        corpus = Corpus(documents_df)
        texts_df = corpus.rows.select("key", "doc_id", "text").repartitionByRange("key")
        sorted_df = texts_df.sortWithinPartitions("key").select(
            "key", "doc_id", encode_utf8(F.make_valid_utf8("text")).alias("data")
        )
        schema = (
            f"shard long, doc_ids array<{sorted_df.schema['doc_id'].dataType.simpleString()}>, "
            "bounds array<long>, planes binary, directory binary, length long"
        )
        build_shards = partial(_build_shards, definition, end_id, shard_tokens)
        writer = map_batches(sorted_df, build_shards, schema).write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(f"{folder}/shards", compression="zstd")

        sizes_df = corpus.spark.read.parquet(f"{folder}/shards").select(
            "shard", "length"
        )
        offsets_df = OrderedGroups(sizes_df, [], [F.col("shard")]).with_sums(
            tokens=F.col("length")
        )
        offsets_df.select("shard", "length", "tokens_before").write.parquet(
            f"{folder}/starts"
        )
        return cls(corpus.spark, folder)

    def documents(self, *derived_columns: Column) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        Any ``derived_columns`` computed from ``ids`` replace it and are evaluated before a shuffle.
        """
        schema = f"doc_id {self._id_type}, position long, n_tokens long, ids binary"
        decoded_df = self._ask(self._shards, _decode_documents, schema)
        base_columns = ["shard", "doc_id", "position", "n_tokens"]
        result_df = self._placed(
            decoded_df.select(*base_columns, *(derived_columns or ["ids"]))
        )
        return result_df.withColumnRenamed("position", "start")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token``, omitting tokens that never occur."""
        shards_df = self._shards.select("shard", *_MATRIX)
        counts_df = self._ask(
            shards_df,
            partial(_count_tokens, sorted(set(tokens))),
            "token long, found long",
        )
        return (
            counts_df.filter("found > 0")
            .groupBy("token")
            .agg(F.sum("found").alias("occurrences"))
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token``, ``position``, ``doc_id`` and in-document ``offset`` per occurrence."""
        schema = f"token long, position long, doc_id {self._id_type}, offset long"
        return self._placed(
            self._ask(
                self._shards, partial(_find_occurrences, sorted(set(tokens))), schema
            )
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return ``position`` and ``token`` for each distinct, in-range ``position``."""
        first = F.col("tokens_before")
        last = F.col("tokens_before") + F.col("length") - 1
        pages_df = self._starts.withColumn(
            "page", F.explode(F.sequence(_page_index(first), _page_index(last)))
        )
        distinct_df = positions_df.select(
            "position", _page_index(F.col("position")).alias("page")
        ).distinct()
        matched_df = join_skewed(distinct_df, pages_df, ["page"]).filter(
            F.col("position").between(first, last)
        )
        requests_df = matched_df.groupBy("shard").agg(
            F.collect_list(F.col("position") - first).alias("wanted")
        )
        shards_df = self._shards.select("shard", *_MATRIX).join(
            broadcast_if_fits(requests_df), "shard"
        )
        return self._placed(
            self._ask(shards_df, _lookup_positions, "position long, token long")
        )

    @staticmethod
    def _ask(shards_df: DataFrame, question: Callable, schema: str) -> DataFrame:
        return map_batches(
            shards_df, partial(_query_shards, question), f"shard long, {schema}"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Convert ``position`` from a shard-local offset to a global offset."""
        offsets_df = broadcast_if_fits(self._starts.select("shard", "tokens_before"))
        position = F.col("tokens_before") + F.col("position")
        result_df = df.join(offsets_df, "shard").withColumn("position", position)
        return result_df.drop("shard", "tokens_before")


def _page_index(position: Column) -> Column:
    return F.floor(position / PAGE_TOKENS)


def _read_tokenizer_definition(path: str | PathLike) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    alters_text = any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or alters_text:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _encode(
    definition: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # A byte-level vocabulary represents each byte as one character.
    vocabulary = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    encode = FragmentEncoder(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids,
        np.array([len(token or "") for token in vocabulary]),
    )
    for block in rebatch(batches, "data", BLOCK_BYTES):
        ids, bounds = encode(block["data"])
        terminated_ids = np.insert(ids, bounds[1:], end_id)
        packed = binary_array(
            terminated_ids, TOKEN_ID_DTYPE.itemsize * (bounds + np.arange(len(bounds)))
        )
        yield pa.record_batch(
            {"key": block["key"], "doc_id": block["doc_id"], "ids": packed}
        )


def _build_shards(
    definition: str, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build shards, using each one's first document key as its id so ids follow sequence order."""
    encoded = _encode(definition, end_id, batches)
    for batch in rebatch(encoded, "ids", TOKEN_ID_DTYPE.itemsize * shard_tokens):
        data, bounds = flatten(batch["ids"])
        ids = data.view(TOKEN_ID_DTYPE)
        planes, directory = WaveletMatrix.pack(ids)
        yield pa.record_batch(
            {
                "shard": batch["key"][:1],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "bounds": [bounds // TOKEN_ID_DTYPE.itemsize],
                "planes": [planes],
                "directory": [directory],
                "length": [len(ids)],
            }
        )


def _query_shards(
    question: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            matrix = WaveletMatrix(*(shard[name].as_py() for name in _MATRIX))
            for columns in question(matrix, shard):
                result = pa.record_batch(columns)
                yield result.add_column(
                    0, "shard", pa.repeat(shard["shard"], len(result))
                )


def _decode_documents(matrix: WaveletMatrix, shard: pa.StructScalar) -> Iterator[dict]:
    bounds = shard["bounds"].values.to_numpy()
    yield {
        "doc_id": shard["doc_ids"].values,
        "position": bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids": binary_array(
            matrix.decode().astype(TOKEN_ID_DTYPE), TOKEN_ID_DTYPE.itemsize * bounds
        ),
    }


def _count_tokens(
    tokens: list[int], matrix: WaveletMatrix, _: pa.StructScalar
) -> Iterator[dict]:
    counts = [matrix.count(token) for token in tokens]
    yield {"token": np.array(tokens, np.int64), "found": np.array(counts, np.int64)}


def _find_occurrences(
    tokens: list[int], matrix: WaveletMatrix, shard: pa.StructScalar
) -> Iterator[dict]:
    bounds = shard["bounds"].values.to_numpy()
    for token in tokens:
        positions = matrix.occurrences(token)
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        yield {
            "token": np.full(len(positions), token, np.int64),
            "position": positions,
            "doc_id": shard["doc_ids"].values.take(doc_indices),
            "offset": positions - bounds[doc_indices],
        }


def _lookup_positions(matrix: WaveletMatrix, shard: pa.StructScalar) -> Iterator[dict]:
    positions = shard["wanted"].values.to_numpy()
    yield {"position": positions, "token": matrix.access(positions)}
