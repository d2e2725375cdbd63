"""Queries that run the corpus operators on the input tables, each taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.llm import (
    boilerplate,
    extraction,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
)
from nextreel.llm.decontamination import Benchmark
from nextreel.llm.frames import text_or_empty
from nextreel.llm.languages import identify_languages, train_language_model
from nextreel.llm.pii import detect_pii, train_tagger
from nextreel.llm.pii_patterns import PATTERN_KINDS
from nextreel.llm.pii_training import generate_training_examples
from nextreel.llm.tables import BENCHMARK, DOCUMENTS, PAGES

N_SHARDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return each document's stats and output hash."""
    cleaned_df = repeats.remove_repeated_substrings(
        DOCUMENTS.load(spark, data_dir), min_bytes=200
    )
    return cleaned_df.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    metadata_df = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(metadata_df, N_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_column(sharded_df, N_SHARDS + 1)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return build_packing_layout(DOCUMENTS.load(spark, data_dir))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces_df = packing.tokenize_into_pieces(docs, capacity=2048)
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, capacity=2048)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extraction.extract_main_text(PAGES.load(spark, data_dir))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = DOCUMENTS.load(spark, data_dir)
    groups_df = simhash.find_near_duplicate_groups(
        docs, shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the quality rules."""
    docs = DOCUMENTS.load(spark, data_dir)
    evaluated_df = quality.Cascade.plan(docs, report=QUALITY_METRICS).judge(docs)
    base_failed = quality.TOO_SHORT.rejects(F.col) | quality.REPETITIVE.rejects(F.col)
    return evaluated_df.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    cleaned_df = boilerplate.remove_boilerplate(
        DOCUMENTS.load(spark, data_dir), min_sites=10
    )
    return cleaned_df.select("doc_id", "text", "n_lines_removed")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all PII spans."""
    docs = DOCUMENTS.load(spark, data_dir)
    tagged_df = detect_pii(docs, train_tagger(generate_training_examples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return tagged_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document leaks the item."""
    benchmark = Benchmark.index(BENCHMARK.load(spark, data_dir))
    return benchmark.leaks(DOCUMENTS.load(spark, data_dir))


def _text_byte_length() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


QUERIES = (
    repeated_passages,
    document_shards,
    packed_pieces,
    page_texts,
    near_duplicates,
    document_languages,
    quality_verdicts,
    texts_without_boilerplate,
    personal_data,
    benchmark_leaks,
)
