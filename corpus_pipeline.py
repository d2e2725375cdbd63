"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` columns;
other columns are dropped. Nulls, duplicate rows and empty tables are handled as documented by each
stage's operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.llm.boilerplate import remove_boilerplate
from nextreel.llm.decontamination import Benchmark
from nextreel.llm.frames import materialize_and_clean_up
from nextreel.llm.quality import Cascade
from nextreel.llm.queries import build_packing_layout
from nextreel.llm.simhash import drop_near_duplicates
from nextreel.llm.tables import BENCHMARK, DOCUMENTS

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return Cascade.plan(docs).keep(docs.select(COLUMNS))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and update ``n_chars``.

    The first document with such a line keeps it, so one copy of a widely duplicated article is
    retained. Documents left with no words are dropped; those that had none pass through unchanged.
    """
    cleaned = remove_boilerplate(docs.select(COLUMNS), min_sites=10, keep_first=True)
    is_modified = F.col("n_lines_removed") > 0
    n_chars = (
        F.when(is_modified, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    )
    filtered = cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a ``benchmark`` item. Null and empty texts are kept."""
    return Benchmark.index(BENCHMARK.load(spark, sf_dir)).remove_from(
        docs.select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
