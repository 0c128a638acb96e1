"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names. Each row is treated as a document, even if its id is null or
duplicated, and empty input produces empty output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.cli import build_io_parser, logging_session
from tonemill.llm.corpus import encode_utf8
from tonemill.llm.decontamination import BenchmarkOverlap
from tonemill.llm.jobs import fit_quality_model, load_multilingual_codec, read_table
from tonemill.llm.near_duplicates import NearDuplicates
from tonemill.llm.progress import CheckpointStore
from tonemill.llm.repeated_lines import RepeatedLines
from tonemill.sources.folders import new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return fit_quality_model(docs, sf_dir).accepted(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence.

    Documents containing only duplicates are dropped, and ``n_chars`` is recomputed for modified
    texts. Null, empty and blank texts are unchanged.
    """
    return RepeatedLines(docs).cleaned_documents()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% Jaccard on five-word shingles).

    Texts with no words are never treated as duplicates.
    """
    return NearDuplicates(docs).kept_documents()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item.

    Texts with no words are kept.
    """
    return BenchmarkOverlap(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip. Null text yields no ids."""
    codec_result = load_multilingual_codec().encode_and_decode("text").alias("coded")
    return docs.select("doc_id", "text", codec_result).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == encode_utf8()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, checkpointing each result as Parquet.

    Checkpoints are written to ``work_folder``, by default a new directory in the shared folder.
    Pass the work folder of an interrupted run to resume after its last completed stage.
    """
    checkpoints = CheckpointStore(
        spark, work_folder or new_work_folder(spark, "pipeline"), sf_dir
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result_of(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_io_parser(__doc__.splitlines()[0])
    parser.add_argument(
        "--work", help="shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args(argv)
    run(logging_session(), args.data, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
