"""Detect and redact personally identifiable information (PII).

Fixed-format PII is detected by :mod:`burstlens.llm.pii_patterns`. Names, street addresses and
credentials depend on context, so they are tagged word by word with a skip-chain CRF. Skip edges
link occurrences of the same capitalised or digit-containing word within a text, ignoring case,
accents and possessive suffixes. "Dr. Okafor" in the first line therefore informs the label of
"OKAFOR'S" in the last, regardless of how many occurrences lie between them.
"""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, cycle, islice, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from burstlens.llm.arrays import offsets_to_row_indices, find_run_offsets
from burstlens.llm.crf import TokenGraph, SkipChainCrf
from burstlens.llm.documents import (
    WORD,
    configure_arrow_batch_size,
    map_texts,
    broadcast_factory,
    text_or_empty,
    iter_text_slices,
)
from burstlens.llm.pii_examples import LEXICON, generate_annotated_example
from burstlens.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from burstlens.llm.words import WordCache, EncodedWords

PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)
LABELS = ("other", "name", "address", "secret")
KINDS = (*PATTERN_KINDS, *LABELS[1:])

# A span requires a word whose PII probability is at least CONFIDENCE. It extends to adjacent words
# that reach SUSPICION, so that names are not partially redacted.
CONFIDENCE, SUSPICION = 0.8, 0.3

# A name label applies to every occurrence of the word in a text. An address label does not, since
# words like "12" or "Road" also occur outside addresses.
_BINDING = [LABELS.index("name")]

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_PUNCTUATION = string.punctuation + string.whitespace + "“”„‘’«»¿¡…"
_HINTS = {word: hint for hint, words in LEXICON.items() for word in words}
_FEATURES_PER_WORD = 5
_EXAMPLES_PER_STEP = 25
_SLICE_BYTES = 2**19

# Padding token for text boundaries. It resembles a sentence end and cannot equal a real word.
_BEYOND_THE_TEXT = "beyond. "

# Maximum length of a sampled training text. Inference always processes the full text.
MAX_EXAMPLE_CHARS = 20_000


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and its feature ids. Id 0 is reserved for unknown features."""

    feature_ids: dict[str, int]
    crf: SkipChainCrf

    @classmethod
    def from_examples(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
        """Fit on (text, spans) pairs, keeping features that occur in at least three texts."""
        cached_features = cache(_features)
        doc_freqs = Counter(
            feature
            for text, _ in examples
            for feature in set().union(*map(cached_features, re.findall(WORD, text)))
        )
        frequent = sorted(feature for feature, count in doc_freqs.items() if count >= 3)
        feature_ids = {feature: index for index, feature in enumerate(frequent, 1)}
        featurizer = _WordFeaturizer(feature_ids)
        batches = []
        for batch in batched(examples, _EXAMPLES_PER_STEP):
            words = EncodedWords.split(
                pa.array([text for text, _ in batch], pa.string())
            )
            labels = [
                label for text, spans in batch for label in _word_labels(text, spans)
            ]
            batches.append((_build_graph(words, featurizer), np.array(labels, int)))
        return cls(
            feature_ids, SkipChainCrf.fit(batches, len(frequent) + 1, len(LABELS))
        )

    @classmethod
    def from_annotated(cls, docs: DataFrame, sample_size: int = 1000) -> Tagger:
        """Fit on at most ``sample_size`` rows with ``text`` and ground-truth ``spans`` columns."""
        rows = _sample_distinct_texts(
            docs.select(text_or_empty().alias("text"), "spans"), sample_size
        )
        return cls.from_examples([(row.text, row.spans or []) for row in rows])

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, sample_size: int = 1000, seed: int = 0
    ) -> Tagger:
        """Fit on synthetic PII inserted into passages from at most ``sample_size`` texts."""
        rows = _sample_distinct_texts(
            docs.select(text_or_empty().alias("text")), sample_size
        )
        source_texts = islice(cycle([row.text for row in rows] or [""]), sample_size)
        random = Random(seed)
        return cls.from_examples(
            [generate_annotated_example(text, random) for text in source_texts]
        )


class PiiDetector:
    """Detects pattern-based and CRF-tagged PII spans in a batch of texts."""

    def __init__(
        self, feature_ids: dict[str, int], weights: dict[str, np.ndarray]
    ) -> None:
        self._vocabulary = _WordFeaturizer(feature_ids)
        self._crf = SkipChainCrf(**weights)

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        spans = find_pattern_spans(texts)
        words = EncodedWords.split(texts)
        graph = _build_graph(words, self._vocabulary)
        marginals = self._crf.consistent_marginals(graph, CONFIDENCE, _BINDING)
        for row in np.unique(
            offsets_to_row_indices(words.bounds)[marginals[0] <= 1 - CONFIDENCE]
        ):
            row_marginals = marginals[:, words.bounds[row] : words.bounds[row + 1]]
            spans[row] += _decode_spans(texts[row].as_py(), row_marginals)
        return [sorted(row_spans, key=_span_sort_key) for row_spans in spans]


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (structs of ``kind``, ``start`` and ``end``) for each row.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start offset, then in
    ``KINDS`` order; spans of different kinds may overlap. If ``tagger`` is omitted, one is fitted
    with :meth:`Tagger.for_corpus`. Detection itself is a single scan with no shuffle.

    Null or empty texts have no spans. Long texts are tagged in linear time, without truncation.
    Duplicate rows and null ids are preserved.
    """
    get_detector = _broadcast_detector(docs, tagger)

    def detect_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": doc_ids, "spans": pa.array(get_detector()(texts), _SPANS)}
        )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, detect_batch, schema, _SLICE_BYTES)


def redact_personal_data(
    docs: DataFrame, tagger: Tagger | None = None, length_column: str | None = None
) -> DataFrame:
    """Redact the :func:`find_personal_data` spans in ``text``, keeping all rows and columns.

    Each span is replaced by a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are
    merged and use the first span's kind. If ``length_column`` exists, it is set to the new length
    of each redacted text. Rows without spans, including those with null text, are unchanged.
    """
    get_detector = _broadcast_detector(docs, tagger)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices([pa.record_batch({"text": texts})], _SLICE_BYTES)
        pairs = zip(
            texts,
            (spans for batch in batches for spans in get_detector()(batch["text"])),
        )
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    configure_arrow_batch_size(docs.sparkSession)
    redacted = redact(F.col("text").cast("string"))
    updates = {"text": F.coalesce(redacted, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(redacted), length_column)
    return docs.withColumns(updates)


def _broadcast_detector(
    docs: DataFrame, tagger: Tagger | None
) -> Callable[[], PiiDetector]:
    tagger = tagger or Tagger.for_corpus(docs)
    return broadcast_factory(
        docs.sparkSession, PiiDetector, tagger.feature_ids, vars(tagger.crf)
    )


def _sample_distinct_texts(rows: DataFrame, size: int) -> list[Row]:
    """Collect up to ``size`` rows with the smallest text hashes, deduplicated by text."""
    rows = rows.filter(F.length("text") <= MAX_EXAMPLE_CHARS).withColumn(
        "hash", F.xxhash64("text")
    )
    min_hashes = rows.select("hash").distinct().orderBy("hash").limit(size)
    sampled = rows.filter(
        F.col("hash") <= F.lit(min_hashes.agg(F.max("hash")).first()[0])
    )
    return sorted(sampled.dropDuplicates(["hash"]).collect(), key=lambda row: row.hash)


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _char_shape(char: str) -> str:
    return (
        "X"
        if char.isupper()
        else "x" if char.isalpha() else "9" if char.isdecimal() else char
    )


def _features(word: str) -> tuple[str, ...]:
    stripped = word.strip(_PUNCTUATION)
    shape = re.sub(r"(.)\1+", r"\1", "".join(map(_char_shape, stripped)))
    if len(shape) > 3 and "9" in shape and shape.isalnum():
        shape = "mixed"
    prefix, _, suffix = word.partition(stripped) if stripped else (word, "", "")
    hint = _HINTS.get(stripped.lower(), "")
    if hint == "title":
        suffix = suffix.removeprefix(".")
    # A cue word is a weak signal for words past the end of its clause.
    ends_clause = suffix[:1] in tuple(".,;!?")
    return (
        f"word {stripped.lower()} {ends_clause}",
        f"shape {shape}",
        f"size {shape} {len(stripped).bit_length()}",
        f"marks {prefix[-1:]} {suffix[:2]}",
        f"hint {hint} {shape[:1]} {ends_clause}",
    )


def _is_skip_candidate(word: str) -> bool:
    stripped = word.strip(_PUNCTUATION)
    return stripped[:1].isupper() or any(map(str.isdecimal, stripped))


def _skip_keys(stripped_words: pa.Array) -> np.ndarray:
    """Normalize punctuation-stripped words and hash them to nonzero skip-edge keys."""

    def normalize(lines: str) -> str:
        stems = re.sub("['’]s$", "", lines.casefold(), flags=re.MULTILINE)
        return re.sub(r"[^\w\n]", "", unicodedata.normalize("NFKD", stems)).replace(
            "_", ""
        )

    normalized = (
        _transform_words(stripped_words, normalize)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(zlib.crc32, normalized), np.uint32) | 1


def _transform_words(words: pa.Array, transform: Callable[[str], str]) -> pa.Array:
    """Apply ``transform`` to all words in a single call by joining them with newlines."""
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[
        0
    ].as_py()
    return pc.split_pattern(pa.array([transform(lines)]), "\n").flatten()[: len(words)]


def _build_word_cache(feature_ids: dict[str, int]) -> WordCache:
    def featurize(word: str) -> list[int]:
        return [
            _is_skip_candidate(word),
            *(feature_ids.get(name, 0) for name in _features(word)),
        ]

    def featurize_batch(words: list[str]) -> tuple[list[int], int]:
        return [
            value for word in words for value in featurize(word)
        ], 1 + _FEATURES_PER_WORD

    return WordCache(featurize_batch, np.uint32)


class _WordFeaturizer:
    """Maps words to feature ids and skip keys without parsing each word in Python.

    A corpus has an unbounded vocabulary but few word shapes, such as "Xxxxxx-9" for
    "Okafór-2". A word unknown to both the tagger and the lexicon has the same features as its
    shape, so only the shape is featurized and cached.
    """

    def __init__(self, feature_ids: dict[str, int]) -> None:
        vocab = (
            feature.split(" ")[1]
            for feature in feature_ids
            if feature.startswith("word ")
        )
        self._known = pa.array([*vocab, *_HINTS], pa.string())
        # Characters outside the Basic Multilingual Plane are rare and left unchanged in a shape.
        self._classes = [_char_shape(chr(code_point)) for code_point in range(2**16)]
        self._memo = _build_word_cache(feature_ids)

    def describe(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's feature ids and skip key (0 if the word gets no skip edges)."""
        stripped_words = pc.utf8_trim(words, _PUNCTUATION)
        is_known = pc.is_in(_transform_words(stripped_words, str.lower), self._known)
        shapes = _transform_words(words, lambda lines: lines.translate(self._classes))
        cache_keys = pc.if_else(is_known, words, shapes).dictionary_encode()
        encoded, _ = self._memo(cache_keys.dictionary.to_numpy(zero_copy_only=False))
        encoded = encoded.reshape(-1, 1 + _FEATURES_PER_WORD).astype(np.intp)
        encoded = encoded.take(cache_keys.indices.to_numpy(), axis=0)
        features = encoded[:, 1:]
        skip_keys = encoded[:, 0]
        # Clear the word identity feature for unknown words: a shape like "99" may be a known word.
        features[~np.asarray(is_known), 0] = 0
        candidate_indices = np.flatnonzero(skip_keys)
        skip_keys[candidate_indices] = _skip_keys(
            stripped_words.take(candidate_indices)
        )
        return features, skip_keys


def _build_graph(words: EncodedWords, featurizer: _WordFeaturizer) -> TokenGraph:
    distinct_words = pa.array(np.append(words.distinct, _BEYOND_THE_TEXT), pa.string())
    return TokenGraph.link(
        *featurizer.describe(distinct_words), words.codes, words.bounds
    )


def _word_labels(text: str, spans: Sequence[Span]) -> Iterator[int]:
    tagged = [span for span in spans if span.kind in LABELS]
    for word in re.finditer(WORD, text):
        kinds = (
            kind
            for kind, start, end in tagged
            if start < word.end() and word.start() < end
        )
        yield LABELS.index(next(kinds, "other"))


def _decode_spans(text: str, marginals: np.ndarray) -> Iterator[Span]:
    """Yield a span for each high-confidence run of same-label words, trimming outer punctuation."""
    labels = np.where(
        marginals[0] <= 1 - SUSPICION, marginals[1:].argmax(axis=0) + 1, 0
    )
    word_offsets = [word.span() for word in re.finditer(WORD, text)]
    for run_start, run_end in pairwise(find_run_offsets(labels)):
        if marginals[0, run_start:run_end].min() <= 1 - CONFIDENCE:
            start = word_offsets[run_start][0]
            end = word_offsets[run_end - 1][1]
            if stripped := text[start:end].strip(_PUNCTUATION):
                start = text.index(stripped, start)
                yield Span(LABELS[labels[run_start]], start, start + len(stripped))


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
