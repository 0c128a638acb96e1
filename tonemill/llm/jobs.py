"""Predefined corpus jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and
``benchmark`` (``item_id``, ``text``). Every job returns one row for each row of ``documents``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.byte_pairs import BytePairCodec
from tonemill.llm.corpus import encode_utf8
from tonemill.llm.decontamination import BenchmarkOverlap
from tonemill.llm.fragments import resolve_tokenizer_path
from tonemill.llm.near_duplicates import NearDuplicates, SimilarityConfig
from tonemill.llm.quality import ACCEPT_FROM, QualityModel
from tonemill.llm.repeated_bytes import remove_repeated_bytes
from tonemill.llm.repeated_lines import RepeatedLines
from tonemill.llm.resharding import ShardedTable, document_size
from tonemill.llm.token_store import TokenStore
from tonemill.sources.folders import new_work_folder

HOLDOUT_MODULUS = 5
SHARD_COUNT = 40
END_OF_DOCUMENT_ID = 0
STORE_TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check if ``doc_id`` is in the 20% holdout set excluded from training. False for null ids."""
    bucket = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS
    return bucket.eqNullSafe(0)


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return QualityModel.fit(documents, labels.filter(~is_held_out()))


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_rank_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the holdout set for model evaluation."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_quality_model(documents, data_dir).score().alias("score")
    scored = documents.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 80%, keeping one per group."""
    config = SimilarityConfig(shingle_words=2, min_percent=80)
    return NearDuplicates(read_table(spark, data_dir, "documents"), config).groups()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 40 shards of similar byte size and return the assignments."""
    source = ShardedTable.of_parquet(spark, f"{data_dir}/documents.parquet")
    resharded = source.reshard(SHARD_COUNT, new_work_folder(spark, "shards"))
    return resharded.read().select(
        "document.doc_id",
        document_size("document.text").alias("size"),
        F.crc32(encode_utf8("document.text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    overlap = BenchmarkOverlap(documents, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids and read back each document's location and checksum."""
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        new_work_folder(spark, "tokens"),
        resolve_tokenizer_path(STORE_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return store.documents(F.crc32("ids").alias("ids_crc32"))


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    round_trip = load_multilingual_codec(tokenizer_dir).encode_and_decode("text")
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    token_ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and line runs, keeping first occurrences, and return the remaining text."""
    return RepeatedLines(read_table(spark, data_dir, "documents")).report()
