"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory containing the
`documents`, `labels` and `benchmark` tables. All but the last preserve the document schema.
The first stage drops null and empty texts, and the second drops duplicate rows. Run standalone,
each stage also handles those rows, empty tables and extra columns as its operator specifies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.llm.decontamination import drop_contaminated
from spindlewatch.llm.frames import materialize
from spindlewatch.llm.packing import tokenize_and_chunk, pack_chunks
from spindlewatch.llm.quality import filter_by_grade
from spindlewatch.llm.queries import CLEAN_GRADE, quality_model, read_table
from spindlewatch.llm.repeats import remove_repeats
from spindlewatch.llm.simhash import drop_near_duplicates
from spindlewatch.llm.tokens import load_word_encoder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being well written and non-toxic exceeds 0.5."""
    return filter_by_grade(docs, quality_model(spark, sf_dir), CLEAN_GRADE)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document and recompute `n_chars`."""
    return remove_repeats(docs, length=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2,048-token sequences."""
    chunks = tokenize_and_chunk(docs, load_word_encoder(), capacity=2048)
    return pack_chunks(chunks, capacity=2048).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        docs, previous_output = output.rows, output
    return docs
