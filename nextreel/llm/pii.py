"""Detect PII using patterns and a skip-chain conditional random field (CRF).

Patterns match PII with a fixed format (see ``pii_patterns``). The CRF adds context-dependent PII:
names, street addresses, local phone numbers, account numbers and secrets. Its nodes are
*mentions*: pattern matches, and words containing a capital letter or digit. Other words are never
tagged and only provide context. Chain edges connect adjacent mentions. Skip edges connect repeats
of a word, and a word to an email address that contains it, at any distance. For example, "Dear Ms
Okafor" also helps detect a standalone "Okafor" pages later.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat
from string import punctuation
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.llm.batches import batch_by_size
from nextreel.llm.crf import Graph, RandomField
from nextreel.llm.frames import valid_utf8_text, broadcast_model
from nextreel.llm.pii_patterns import Span, pattern_spans
from nextreel.operators.partitioning import repartition_small_input

LEARNED_KINDS = ("name", "address", "local_phone", "account", "secret")
LABELS = ("other", "pattern", *LEARNED_KINDS)
# Minimum PII probability for the CRF to tag a mention.
MIN_CONFIDENCE = 0.75
# A word with more mentions than this in a text is labelled by its highest-scoring mention, scored
# without the skip edges between repeats.
DENSE_MENTION_THRESHOLD = 6
# Characters of text batched into one graph.
CHARS_PER_GRAPH = 1 << 19
# Number of mentions whose feature strings are built at once; the graph stores only feature ids.
MENTIONS_AT_ONCE = 1 << 12
EXAMPLES_PER_STEP = 100

_UPPERCASE_CHARS = "".join(filter(str.isupper, map(chr, range(0x2000))))
_MENTION = re.compile(rf"[0-9{_UPPERCASE_CHARS}]\w*+(?:(?:[-/]|['’](?!s\b))\w++)*+")
_NAME_IN_ADDRESS = re.compile("[a-z]{3,}")
_MENTION_SEPARATOR = re.compile(r"\)? \(?|[.)-]")
_N_FEATURES, _N_EDGE_TYPES = 11, 4
# Index of the feature that encodes how a mention is linked to earlier ones.
_ROLE_FEATURE_INDEX = 2
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class _MentionGraph:
    """The mentions in a batch of texts, with their features and edges."""

    def __init__(self, texts: Sequence[str]):
        self.matches = list(map(pattern_spans, texts))
        # Per mention: (text index, start, end, pattern kind or None).
        self.places: list[tuple[int, int, int, str | None]] = []
        self._texts = texts
        # Per mention: the features that depend on the rest of the document.
        self._traits: list[tuple[str, str, str]] = []
        self.chained: list[tuple[int, int]] = []
        self._repeated: list[tuple[int, int]] = []
        # Edges from email addresses to their words: single-part ("info@") and multi-part
        # ("first.last@").
        self._similar: tuple[list[tuple[int, int]], ...] = ([], [])
        for text_index, text in enumerate(texts):
            self._read(text_index, text)

    def graph(self, vocabulary: Sequence[dict[str, int]]) -> Graph:
        """Build the CRF graph, encoding out-of-vocabulary values as their feature's index."""
        feature_ids = np.zeros((len(self.places), _N_FEATURES), np.int32)
        rows = self._features()
        for offset in range(0, len(feature_ids), MENTIONS_AT_ONCE):
            batch = feature_ids[offset : offset + MENTIONS_AT_ONCE]
            for feature, values in enumerate(zip(*islice(rows, len(batch)))):
                batch[:, feature] = list(
                    map(vocabulary[feature].get, values, repeat(feature))
                )
        edges = (self.chained, self._repeated, *self._similar)
        flat_edges = (
            np.fromiter(chain.from_iterable(pairs), np.int64) for pairs in edges
        )
        return Graph(feature_ids, [nodes.reshape(-1, 2) for nodes in flat_edges])

    def feature_uses(self) -> set[tuple[int, tuple[int, str]]]:
        """Return the distinct ``(text index, (feature index, value))`` pairs."""
        rows = zip(self.places, self._features())
        return {
            (mention[0], entry) for mention, row in rows for entry in enumerate(row)
        }

    def _features(self) -> Iterator[tuple[str, ...]]:
        for (text_index, start, end, _), doc_features in zip(self.places, self._traits):
            yield doc_features + _context_features(self._texts[text_index], start, end)

    def _read(self, text_index: int, text: str) -> None:
        nodes_by_word: dict[str, list[int]] = {}
        emails_by_word: dict[str, tuple[int, bool]] = {}
        tokens = set(chain.from_iterable(map(str.split, text.split("\n"))))
        prev_word, prev_end = "", -4
        for start, end, kind in _find_mentions(text, self.matches[text_index]):
            node = len(self.places)
            word = text[start:end]
            n_earlier = 0
            is_adjacent = start - prev_end < 4
            if is_adjacent and word == prev_word and word.isalpha():
                # Collapse consecutive repeats into one mention so they don't reinforce each other.
                prev_end = end
                continue
            if is_chained := is_adjacent and _MENTION_SEPARATOR.fullmatch(
                text, prev_end, start
            ):
                self.chained.append((node - 1, node))
            if kind == "email":
                name_parts = _NAME_IN_ADDRESS.findall(word.partition("@")[0].lower())
                emails_by_word.update(
                    dict.fromkeys(name_parts, (node, len(name_parts) > 1))
                )
            elif not kind and len(word) > 2:
                earlier_nodes = nodes_by_word.setdefault(
                    word.casefold().replace("-", ""), []
                )
                # Link only to the first and previous mentions. This keeps the graph sparse while
                # any two repeats stay within two hops.
                if n_earlier := min(len(earlier_nodes), 2):
                    self._repeated += zip(
                        {earlier_nodes[0], earlier_nodes[-1]}, repeat(node)
                    )
                earlier_nodes.append(node)
            shape = kind or _shape_feature(word)
            role = _role_feature(n_earlier, bool(is_chained))
            lowercase_usage = f"{shape} {word.isalpha() and word.lower() in tokens}"
            self.places.append((text_index, start, end, kind))
            self._traits.append((intern(shape), intern(lowercase_usage), intern(role)))
            prev_word, prev_end = word, end
        for word, (email_node, is_multipart) in emails_by_word.items():
            if word in nodes_by_word:
                self._similar[is_multipart].append((email_node, nodes_by_word[word][0]))


def _find_mentions(
    text: str, matches: list[Span]
) -> Iterator[tuple[int, int, str | None]]:
    """Yield ``(start, end, kind)`` for pattern matches and the mentions between them, in order."""
    cursor = 0
    for kind, span_start, span_end in [
        *sorted(matches, key=lambda span: span.start),
        (None, len(text), 0),
    ]:
        for word_match in _MENTION.finditer(text, cursor, span_start):
            start, end = word_match.span()
            while start > cursor and (
                text[start - 1].isalnum() or text[start - 1] == "_"
            ):
                start -= 1
            yield start, end, None
            cursor = end
        if kind and span_start >= cursor:
            yield span_start, span_end, kind
        cursor = max(cursor, span_end)


def _role_feature(n_earlier: int, is_chained: bool) -> str:
    return f"{n_earlier} {is_chained}"


def _shape_feature(word: str) -> str:
    if word.isalpha():
        return "title" if word.istitle() else "upper" if word.isupper() else "camel"
    n_digits = sum(map(str.isdigit, word))
    if not n_digits:
        return "title" if word.istitle() else "compound"
    if any(map(str.isalpha, word)):
        return f"mixed {min(len(word) // 6, 4)} {word.isupper()}"
    return f"digits {min(n_digits, 14)} {min(len(word) - n_digits, 3)}"


def _context_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """Return features for a mention's text and the surrounding words and punctuation."""
    prev3, prev2, prev1 = ("", "", "", *text[max(start - 40, 0) : start].split())[-3:]
    next_tokens = text[end : end + 16].split(None, 1)
    cue_word = (
        prev1.strip(punctuation) or prev2.strip(punctuation) or prev3.strip(punctuation)
    )
    # Within a run of capitalised words, the word preceding the run is also informative.
    word_before_run = (prev3 if prev2.istitle() else prev2) if prev1.istitle() else ""
    return (
        text[start:end].lower(),
        cue_word.lower(),
        f"{prev2} {prev1}".lower(),
        prev2 if prev1.istitle() else "",
        word_before_run.lower(),
        "a" if prev1[-1:].isalpha() else prev1[-1:],
        text[end : end + 1],
        next_tokens[0].strip(punctuation).lower() if next_tokens else "",
    )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its feature vocabulary."""

    vocabulary: tuple[dict[str, int], ...]
    field: RandomField

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span] | None]], min_count: int
    ) -> "Tagger":
        """Train on texts and their annotated spans."""
        batches = [
            (
                _MentionGraph([text for text, _ in batch]),
                [spans or () for _, spans in batch],
            )
            for batch in batch_by_size(examples, lambda example: 1, EXAMPLES_PER_STEP)
        ]
        # Count each value once per example, so a name repeated in one example is not memorised.
        counts = Counter(
            entry for mentions, _ in batches for _, entry in mentions.feature_uses()
        )
        frequent_features = sorted(
            entry for entry, count in counts.items() if count >= min_count
        )
        vocabulary = tuple({} for _ in range(_N_FEATURES))
        for feature_id, (feature, value) in enumerate(frequent_features, _N_FEATURES):
            vocabulary[feature][value] = feature_id
        labelled_graphs = [
            (mentions.graph(vocabulary), _label_mentions(mentions, spans))
            for mentions, spans in batches
        ]
        shape = _N_FEATURES + len(frequent_features), _N_EDGE_TYPES, len(LABELS)
        return cls(vocabulary, RandomField.fit(labelled_graphs, shape))

    def spans_of(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern matches, then its CRF spans, each sorted by kind and start."""
        mentions = _MentionGraph(texts)
        graph = mentions.graph(self.vocabulary)
        marginals = self._beliefs(graph)
        kinds = np.where(
            marginals.sum(axis=1) >= MIN_CONFIDENCE, marginals.argmax(axis=1), -1
        )
        kinds[[bool(mention[3]) for mention in mentions.places]] = -1
        kinds = self._with_crowds_settled(graph, kinds)
        continuation_nodes = {
            node
            for prev_node, node in mentions.chained
            if kinds[prev_node] == kinds[node]
        }
        spans_by_text = [list(matches) for matches in mentions.matches]
        for kind_index, kind in enumerate(LEARNED_KINDS):
            for node in np.flatnonzero(kinds == kind_index).tolist():
                text_index, start, end, _ = mentions.places[node]
                if node in continuation_nodes:
                    start = spans_by_text[text_index].pop().start
                spans_by_text[text_index].append(Span(kind, start, end))
        return spans_by_text

    def tagged(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its spans, running inference in batches."""
        for batch in batch_by_size(
            (text.as_py() for text in texts), len, CHARS_PER_GRAPH
        ):
            yield from zip(batch, self.spans_of(batch))

    def _beliefs(self, graph: Graph) -> np.ndarray:
        return self.field.marginals(graph)[:, -len(LEARNED_KINDS) :]

    def _with_crowds_settled(self, graph: Graph, kinds: np.ndarray) -> np.ndarray:
        """Return ``kinds`` with frequently repeated words rescored without their repeat edges.

        Skip edges accumulate evidence across repeats, so a weak signal that recurs often enough
        outweighs any cue, positive or negative. Instead, a tagged mention that is confident in
        isolation labels its whole group of repeats, and a group with no plausible PII mention is
        left untagged.
        """
        chain_edges, repeat_edges, *email_edges = graph.edges
        group_ids = np.arange(len(kinds))
        np.minimum.at(group_ids, repeat_edges[:, 1], repeat_edges[:, 0])
        is_dense = np.bincount(group_ids)[group_ids] > DENSE_MENTION_THRESHOLD
        if not (is_tagged_dense := is_dense & (kinds >= 0)).any():
            return kinds
        features = graph.features.copy()
        role_vocabulary = self.vocabulary[_ROLE_FEATURE_INDEX]
        features[:, _ROLE_FEATURE_INDEX] = role_vocabulary.get(
            _role_feature(0, False), _ROLE_FEATURE_INDEX
        )
        features[chain_edges[:, 1], _ROLE_FEATURE_INDEX] = role_vocabulary.get(
            _role_feature(0, True), _ROLE_FEATURE_INDEX
        )
        isolated_probs = self._beliefs(
            Graph(features, [chain_edges, repeat_edges[:0], *email_edges])
        ).sum(axis=1)
        lacks_evidence = is_dense & (
            np.bincount(group_ids, isolated_probs > 1 - MIN_CONFIDENCE)[group_ids] == 0
        )
        is_confident = is_tagged_dense & (isolated_probs >= MIN_CONFIDENCE)
        group_kinds = np.full(len(kinds), -1)
        np.maximum.at(group_kinds, group_ids[is_confident], kinds[is_confident])
        return np.where(
            lacks_evidence | (group_kinds[group_ids] >= 0),
            group_kinds[group_ids],
            kinds,
        )


def train_tagger(
    examples: DataFrame, max_chars: int = 5_000_000, min_count: int = 10
) -> Tagger:
    """Train a tagger on ``examples``: texts annotated with ``spans`` of ``LEARNED_KINDS``.

    Examples may be annotated manually or come from ``pii_training``. Training runs on the driver,
    so more than ``max_chars`` characters raises ``ValueError``. Feature values seen in fewer than
    ``min_count`` examples are out of vocabulary. With no examples, only patterns are detected.
    """
    examples = examples.select(valid_utf8_text().alias("text"), "spans").filter(
        "text != ''"
    )
    if (examples.agg(F.sum(F.length("text"))).first()[0] or 0) > max_chars:
        raise ValueError(f"the examples have more than {max_chars} characters")
    return Tagger.fit(examples.orderBy(F.xxhash64("text"), "text").collect(), min_count)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``, the ``(kind, start, end)`` of each PII occurrence in ``text``.

    CRF predictions never change or overlap a pattern match. A null or empty text has no spans. A
    text is never split across graphs, so skip edges cover its full length. Rows are processed
    independently, including duplicates, with no shuffle. Empty input returns no rows. Other columns
    are preserved, except that an existing ``spans`` column is overwritten.
    """
    tagger_broadcast = broadcast_model(docs.sparkSession, tagger)

    @F.arrow_udf("ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in tagger_broadcast.value.tagged(texts)],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return repartition_small_input(docs).withColumn(
        "spans", find_spans(valid_utf8_text())
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind in angle brackets; nulls are preserved."""
    tagger_broadcast = broadcast_model(docs.sparkSession, tagger)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(*tagged_text)
                for tagged_text in tagger_broadcast.value.tagged(texts)
            ],
            pa.string(),
        )

    redacted_text = F.when(F.isnotnull("text"), redact_batch(valid_utf8_text()))
    return repartition_small_input(docs).withColumn("text", redacted_text)


def _label_mentions(
    mentions: _MentionGraph, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return each mention's index in ``LABELS``, based on the annotated span it overlaps."""

    def get_label_index(
        text_index: int, start: int, end: int, pattern_kind: str | None
    ) -> int:
        overlapping_kinds = (
            span.kind
            for span in spans[text_index]
            if span.start < end and start < span.end
        )
        learned_kinds = (kind for kind in overlapping_kinds if kind in LEARNED_KINDS)
        return LABELS.index("pattern" if pattern_kind else next(learned_kinds, "other"))

    return np.array(
        [get_label_index(*mention) for mention in mentions.places], np.int64
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
