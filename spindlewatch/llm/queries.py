"""Predefined queries over a corpus. Each takes a Spark session and the corpus directory.

The directory holds the Parquet tables `documents`, `labels`, `benchmark`, `pages`, `conversations`
and `embeddings`, each at `<data_dir>/<table>.parquet`. Large output values are reported as hashes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.llm.chat import format_conversations
from spindlewatch.llm.decontamination import find_contamination
from spindlewatch.llm.extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from spindlewatch.llm.frames import total_span_length, to_utf8_bytes
from spindlewatch.llm.packing import tokenize_and_chunk, pack_chunks
from spindlewatch.llm.quality import QualityModel, fit_quality_model, grade_documents
from spindlewatch.llm.repeats import find_repeats, bytes_outside_spans
from spindlewatch.llm.search import quantize, top_k
from spindlewatch.llm.simhash import near_duplicate_groups
from spindlewatch.llm.token_counts import length_histogram, with_suffix_sums
from spindlewatch.llm.tokens import load_word_encoder
from spindlewatch.llm.urls import (
    SEED_WORDS,
    Rule,
    fit_url_model,
    has_seed_word,
    classify_urls,
    tokenize_urls,
    count_words,
)
from spindlewatch.session import create_small_df, ensure_parallelism

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# A labelled document scores one point for being well written and one for being non-toxic.
CLEAN_GRADE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on labels derived from page markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        ensure_parallelism(pages), fit_extractor(label_by_markup(pages))
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a word-based classifier."""
    word_counts = count_words(_read_documents(spark, data_dir))
    seed_rows = ({"word": word, "uses": 1} for word in SEED_WORDS)
    lexicon = word_counts.union(create_small_df(spark, seed_rows, word_counts.schema))
    urls = tokenize_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), lexicon
    )
    model = fit_url_model(urls.withColumn("blocked", has_seed_word("host")))
    return classify_urls(urls, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "host_words"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and pack documents into 2,048-token sequences, and return each chunk's position."""
    chunks = tokenize_and_chunk(_read_documents(spark, data_dir), load_word_encoder())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as canonical JSON, with no tools allowed."""
    return format_conversations(read_table(spark, data_dir, "conversations"), tools={})


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with cumulative totals and quantiles."""
    return with_suffix_sums(
        length_histogram(_read_documents(spark, data_dir), load_word_encoder())
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the ordinal quality model on the corpus's labelled documents."""
    grade = F.col("quality") + 1 - F.col("toxic")
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), ratings, CLEAN_GRADE + 1
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    model = quality_model(spark, data_dir)
    return grade_documents(_read_documents(spark, data_dir), model, CLEAN_GRADE).drop(
        "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        total_span_length("repeats").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "repeats"), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for each embedding whose id is a multiple of 100."""
    embeddings = ensure_parallelism(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
