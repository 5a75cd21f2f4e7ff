"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing ``labels``
and ``benchmark``. The first four stages filter rows and pass all columns through unchanged,
regardless of their names. Empty input produces empty output.

The two quality stages evaluate each row on its own text, treating null text as empty. From
deduplication onward, documents are keyed by ``doc_id``: rows with a null id are dropped, and for
duplicate ids, the row whose text sorts last is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ringledger.llm.decontamination import drop_contaminated
from ringledger.llm.near_duplicates import drop_near_duplicates
from ringledger.llm.packing import split_into_pieces, pack_pieces
from ringledger.llm.quality_classifier import drop_low_quality, fit_quality
from ringledger.llm.quality_rules import drop_rejected
from ringledger.llm.tables import read_table
from ringledger.llm.tokenizer import TokenizerFile
from ringledger.storage.scratch import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality rules."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into 2,048-token sequences."""
    packed = pack_pieces(split_into_pieces(docs, TokenizerFile.load(spark)))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
