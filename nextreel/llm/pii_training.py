"""Weak supervision for training the PII tagger on unlabeled corpora.

Synthetic names, addresses, numbers and secrets are injected into excerpts of the corpus, along with
non-PII hard negatives. This teaches the tagger the corpus's normal use of capitals and digits, the
cue phrases that introduce PII, and that a value keeps its label when repeated without its cue.
"""

import re
from collections.abc import Callable, Iterator
from itertools import filterfalse
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextreel.llm.frames import valid_utf8_text, store
from nextreel.llm.pii import LEARNED_KINDS
from nextreel.llm.pii_patterns import Span

EXCERPT_WORDS = 80

# Cue phrases for each kind in English, German, French and Spanish; {} is the value placeholder.
CUE_TEMPLATES = {
    "name": (
        "Mr {}|Mr. {}|Mrs {}|Mrs. {}|Ms {}|Ms. {}|Dr {}|Dr. {}|Prof. {}|Dear {},|my name is {}|"
        "Dear Mr {},|Dear Mrs {},|Dear Ms {},|Dear Dr {},|Sehr geehrte Frau {},|"
        "Name: {}|contact {}|signed {}|written by {}|Regards, {}|patient {}|Herr {}|Frau {}|"
        "ich heiße {}|Monsieur {}|Madame {}|Mme {}|je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "address": "{}|lives at {}|address: {}|deliver to {}|wohnt {}|Adresse: {}|habite {}|vive en {}",
    "local_phone": "call {}|call me on {}|phone: {}|tel. {}|mobile {}|Telefon {}|teléfono {}",
    "account": "{}|{}|{}|{}|{}|{}|account {}|card number {}|IBAN {}|Konto {}|compte {}|cuenta {}",
    "secret": (
        'token = "{}"|token: {}|api_key = "{}"|key={}|secret: {}|password: {}|password = "{}"|'
        "Bearer {}|Passwort: {}|contraseña: {}"
    ),
    "title": "{}|{}|{}|the {}|in {}|from {}|by {}|at {}|to {}|under {}|der {}|la {}|de {}|({})",
    "figure": "{}|{}|version {}|page {}|in {}|about {}|no. {}|commit {}|order {}|ISBN {}|({})",
}
STREET_TEMPLATES = (
    "{n} {w} Street|{n} {w} Road|{n} {w} Avenue|{n} {w} Lane|"
    "{w} Straße {n}|{n} Rue {w}|Calle {w} {n}"
)
# Value formats: # is a digit, ^ an uppercase letter, % a hex digit and * a letter or digit.
VALUE_TEMPLATES = {
    "local_phone": (
        "###-###-####",
        "### ### ####",
        "0### #######",
        "0# ## ## ## ##",
        "###-####",
    ),
    "account": (
        *(
            "#" * 16,
            "#" * 15,
            "####-####-####-####",
            "#### #### #### ####",
            "^^" + "#" * 20,
        ),
        *("###-##-####", "#" * 16 + " " + "#" * 16),
    ),
    "secret": (
        "%" * 40,
        "%" * 32,
        "*" * 23 + "#",
        "sk_" + "*" * 31 + "#",
        "*" * 9 + "#",
    ),
    "figure": (
        *(
            "#",
            "##",
            "###",
            "19##",
            "20##",
            "#.#",
            "##.#.#",
            "####-##-##",
            "##:##",
            "###,###",
        ),
        *(
            "##/##/####",
            "19##-20##",
            "######",
            "########",
            "^#",
            "^^-###",
            "%" * 7,
            "%" * 40,
        ),
    ),
}
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# A long token with a digit may be a real number or secret, so it is unsafe as a negative example.
_AMBIGUOUS_TOKEN = re.compile(r"\b(?=[\w-]*\d)[\w-]{12,}+(?!\S*@)")

# (phrase, kind, value), where kind and value describe the PII in the phrase.
_Insertion = tuple[str, str, str]


def generate_training_examples(
    docs: DataFrame, n_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` ``(text, spans)`` rows from excerpts of uniformly sampled ``docs``.

    Documents are reused if there are fewer than ``n_examples``. Null texts are treated as empty.
    """
    n_docs = max(docs.count(), 1)
    text = valid_utf8_text()
    sample_hash = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40))
    start = 1 + sample_hash % F.greatest(F.length(text) - 8 * EXCERPT_WORDS, F.lit(1))
    replica_index = F.explode(F.sequence(F.lit(1), F.lit(-(-n_examples // n_docs))))
    excerpts_df = (
        docs.select(
            sample_hash.alias("ticket"),
            F.substring(text, start, 8 * EXCERPT_WORDS).alias("text"),
        )
        .where(F.col("ticket") <= (1 << 40) * min(2 * n_examples / n_docs, 1))
        .withColumn("turn", replica_index)
        .orderBy("ticket", "turn")
        .limit(n_examples)
    )
    schema = StructType.fromDDL(
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                inject_synthetic_pii(row["text"], Random(row["ticket"] + row["turn"]))
                for row in batch.to_pylist()
            ]
            rows = [{"text": text, "spans": spans} for text, spans in examples]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return store(excerpts_df.mapInArrow(annotate, schema))


def inject_synthetic_pii(excerpt: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII and hard negatives between words; return the text and its PII spans."""
    # Real documents start with a capital letter, but excerpts rarely do.
    excerpt = excerpt[:1].upper() + excerpt[1:]
    safe_words = filterfalse(
        _AMBIGUOUS_TOKEN.search, excerpt.split(" ")[:EXCERPT_WORDS]
    )
    phrases: list[_Insertion] = [(word, "", "") for word in safe_words]
    excerpt_words = re.findall(r"[^\W\d_]{3,}", excerpt)

    def generate_word() -> str:
        if excerpt_words and rng.random() < 0.15:
            return rng.choice(excerpt_words).capitalize()
        syllables = (
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )
        return "".join(syllables).capitalize()

    # Capitalised non-name words must outnumber names, as they do in real text.
    kinds = [
        "title",
        *rng.sample([*CUE_TEMPLATES, "account", "name", "name", "title"], 3),
    ]
    insertions = [
        insertion
        for kind in kinds
        for insertion in _generate_insertions(kind, rng, generate_word)
    ]
    if excerpt_words and rng.random() < 0.3:
        # Hard negative: an ordinary word is not a name just because an email address starts with it.
        word = rng.choice(
            [token for token in excerpt_words if token.istitle()] or excerpt_words
        )
        insertions.append((f"{word.lower()}{rng.randrange(99)}@example.org", "", ""))
    rng.shuffle(insertions)
    # Pad so that each insertion gets a distinct position and no two are adjacent.
    phrases += [("and", "", "")] * (len(insertions) - len(phrases))
    for position, insertion in zip(
        sorted(rng.sample(range(len(phrases)), len(insertions)))[::-1], insertions
    ):
        phrases.insert(position, insertion)
    spans, offset = [], 0
    for phrase, kind, value in phrases:
        if kind in LEARNED_KINDS:
            start = offset + phrase.rindex(value)
            spans.append(Span(kind, start, start + len(value)))
        offset += len(phrase) + 1
    return " ".join(phrase for phrase, _, _ in phrases), spans


def _generate_insertions(
    kind: str, rng: Random, generate_word: Callable[[], str]
) -> Iterator[_Insertion]:
    """Yield a synthetic value of ``kind`` in a cue phrase, plus a random number of repeats."""
    cue = rng.choice(CUE_TEMPLATES[kind].split("|"))
    if kind in ("name", "title"):
        words = [generate_word() for _ in range(rng.choice([1, 2, 2, 2, 3]))]
        if kind == "title" and rng.random() < 0.15:
            # Simulate headlines and keyword spam, which are long runs of capitalised words.
            words = rng.choices(
                words + [generate_word() for _ in words], k=rng.randint(4, 12)
            )
        elif kind == "title" and rng.random() < 0.15:
            words = [word.upper() for word in words]
        value = " ".join(words)
        # Titles repeat the most; otherwise the tagger would label any frequent word as a name.
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 9 if kind == "name" else 16])):
            mention = rng.choice([value, words[0], words[-1], words[-1]])
            yield mention + rng.choice(["", "", "", ",", ".", "'s"]), kind, mention
        if kind == "name" and rng.random() < 0.2:
            cue = "{}"
            yield ".".join(words).lower() + "@example.org", "", ""
    elif kind == "address":
        template = rng.choice(STREET_TEMPLATES.split("|"))
        value = template.format(n=rng.randint(1, 250), w=generate_word())
    else:
        template = rng.choice(VALUE_TEMPLATES[kind])
        value = "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
        )
    if kind in VALUE_TEMPLATES and rng.random() < 0.15:
        cue, value = cue.upper(), value.upper()
    # If a kind never repeated in training, skip edges would count as evidence against it.
    n_repeats = 0 if kind in ("name", "title") else rng.choice([0, 0, 0, 0, 1, 1, 2, 4])
    for phrase in [cue, *rng.choices([cue, "{}"], k=n_repeats)]:
        punctuation = (
            rng.choice(["", "", "", ",", ".", "!"]) if phrase.endswith("}") else ""
        )
        yield phrase.format(value) + punctuation, kind, value
