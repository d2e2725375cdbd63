"""Small test corpora. All words, people and numbers are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.llm.tables import DOCUMENTS
from tests.support import write_rows

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es st ing ly".split(),
    "de": "sch ein ich ung ge be ver keit zu au ie tz ä ö ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по ли ть".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key version body anchor start count group line place site shard slot spans kept score "
    "fingerprint removed places _ __ _______"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate a single line of sentences made of synthetic words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice(["", ".", *[""] * 8])
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return records with null, empty, blank or long texts, null IDs, and duplicate IDs, texts and rows."""
    duplicate_record = 7, generate_text(7, 90), "en", "b", 1
    return [
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\n\x0b\x0c\r ", "de", None, 7),
        (4, "Ünï\x00cödé 😀 words joined here\r\n" * 9, "de", "a", 1),
        (5, generate_text(5, 30_000), "en", "b", 1),
        (-(2**63), "One", "en", "c", 3),
        (2**63 - 1, "two WORDS", "en", "c", 9),
        duplicate_record,
        duplicate_record,
        (8, generate_text(8, 70, "de"), "de", "c", 1),
        (8, generate_text(9, 70, "ru"), "ru", "c", 1),
        (None, generate_text(10, 80), "en", "d", 1),
        (None, generate_text(8, 70, "de"), None, None, None),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame, padding short records with nulls."""
    padded = [(*record, *[None] * (5 - len(record))) for record in records]
    return spark.createDataFrame(padded, DOCUMENTS.schema).coalesce(3)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``documents`` DataFrame from ``texts``, with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each set to the sentinel value "mine"."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_columns_preserved(result: DataFrame, *overwritten_columns: str) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` are unchanged, except those the operator outputs."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert {
        value for row in result.select(preserved_columns).collect() for value in row
    } == {"mine"}


def write_documents_table(tmp_path, records: list[tuple]) -> str:
    """Write ``records`` as the ``documents`` table under ``tmp_path`` and return that directory."""
    write_rows(tmp_path / "documents.parquet", DOCUMENTS, records)
    return str(tmp_path)
