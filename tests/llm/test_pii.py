"""PII tests. All names, addresses, numbers and credentials are synthetic."""

import re
import unicodedata
import zlib
from dataclasses import replace
from itertools import product
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burstlens.llm import pii
from burstlens.llm.crf import TokenGraph, SkipChainCrf
from burstlens.llm.documents import WORD
from burstlens.llm.pii import (
    PiiDetector,
    Tagger,
    find_personal_data,
    redact_personal_data,
)
from burstlens.llm.pii_examples import generate_annotated_example
from burstlens.llm.pii_patterns import PATTERNS, find_pattern_spans
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, prose
from tests.rows import collect_tuples

CARD_NUMBER = "4111 1111-1111 1111"


@pytest.fixture(scope="module")
def tagger(spark):
    return Tagger.for_corpus(documents(spark, [None, *map(prose, range(200))]))


def find_pii_matches(text, tagger):
    (spans,) = PiiDetector(tagger.feature_ids, vars(tagger.crf))(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("é😀 a.b@c.example.", [("email", 3, 16)]),
        ("a@b.c_d@e.f g@h", [("email", 0, 5), ("email", 5, 11)]),
        (
            "10.0.0.255 1.2.3.256 999.1.2.3.4 0001.2.3.4",
            [("ip", 0, 10), ("ip", 33, 43)],
        ),
        (f"{CARD_NUMBER}, 4111111111111112, 0 {CARD_NUMBER} 0000", [("card", 0, 19)]),
        ("+1 (555) 010-0199. +1 555 0100, +1234567890123456", [("phone", 0, 17)]),
        (
            "9" * 200_000 + ".1.1.1 " + "a" * 200_000 + " x@y.z",
            [("email", 400_008, 400_013)],
        ),
    ],
    ids=range(6),
)
def test_patterns_are_matched_once_then_validated(text, wanted):
    assert find_pattern_spans(pa.array([text])) == [wanted]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*"a_@.-+ (01", "1.2.", "00000", "@b.c", "٣"])).map(
        "".join
    )
)
def test_optimized_scan_matches_plain_regex_search(text):
    expected = [
        (pattern.kind, *match.span())
        for pattern in PATTERNS
        for match in re.finditer(pattern.regex, text)
        if pattern.valid(match[0])
    ]
    assert find_pattern_spans(pa.array([text])) == [expected]


@pytest.mark.parametrize(
    ("skip_keys", "tolerance"), [([0] * 7, 1e-5), ([1, 0, 0, 1, 0, 1, 0], 0.02)]
)
def test_marginals_are_exact_on_chains_and_approximate_on_loopy_graphs(
    skip_keys, tolerance
):
    rng = np.random.default_rng(0)
    emission, transition, skip = (
        rng.normal(0, 0.6, shape).astype(np.float32)
        for shape in [(7, 5, 3), (3, 3), (3, 3)]
    )
    emission[:, 0, 1:] += 8
    crf = SkipChainCrf(emission, transition, skip)
    graph = TokenGraph.link(
        np.arange(7)[:, None], np.array(skip_keys), np.arange(6), np.array([0, 6])
    )
    unary_potentials = crf.propagate(graph, sweeps=0).local
    expected = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        skip_score = skip[labels[graph.earlier], labels[graph.later]].sum()
        pairwise_score = transition[labels[:-1], labels[1:]].sum() + skip_score
        expected[labels, range(6)] += unary_potentials[
            labels, range(6)
        ].prod() * np.exp(pairwise_score)
    np.testing.assert_allclose(
        crf.propagate(graph).marginals(),
        expected / expected.sum(axis=0),
        atol=tolerance,
    )


def test_skip_edges_propagate_name_label_to_distant_mentions_without_cues(tagger):
    uncued_text = f"{prose(501, 500)} and Okafór left with OKAFOR'S bag"
    text = f"we met Dr. Okafor at noon {uncued_text}"
    assert find_pii_matches(text, tagger) == [
        ("name", mention) for mention in ("Okafor", "Okafór", "OKAFOR'S")
    ]
    assert find_pii_matches(uncued_text, tagger) == []
    linear_chain_tagger = replace(
        tagger, crf=replace(tagger.crf, skip=0 * tagger.crf.skip)
    )
    assert find_pii_matches(text, linear_chain_tagger) == [("name", "Okafor")]


@pytest.mark.parametrize("repeats", [50, 2000])
def test_tags_all_mentions_with_one_context_cue_and_none_without(tagger, repeats):
    uncued_text = " ".join(f"{prose(n, 12)} and Okafor left" for n in range(repeats))
    for text in (
        f"we met Dr. Okafor at noon {uncued_text}",
        f"{uncued_text} so we met Dr. Okafor at noon",
    ):
        assert find_pii_matches(text, tagger) == [("name", "Okafor")] * (repeats + 1)
    assert find_pii_matches(uncued_text, tagger) == []


def test_nearby_mentions_do_not_block_propagation_to_later_mentions(tagger):
    text = f"we met Dr. Okafor at noon with Okafor and Okafor {prose(7, 40)} and Okafor left"
    assert find_pii_matches(text, tagger) == [("name", "Okafor")] * 4


def test_name_labels_propagate_across_contexts_but_address_labels_do_not(tagger):
    cued_text = "we met Dr. Okafor who lives at 12 Elm Road, they say"
    matches = find_pii_matches(
        f"{cued_text} {prose(3, 40)} in 1998 Okafor Policy had 12 of them", tagger
    )
    assert sum(text.count("Okafor") for kind, text in matches if kind == "name") == 2
    assert [match for match in matches if match[0] != "name"] == [
        ("address", "12 Elm Road")
    ]


def test_redacts_all_mentions_only_in_documents_with_context_cue(spark, tagger):
    uncued_text = " ".join(f"{prose(n, 12)} and Okafor left" for n in range(50))
    cued_text = f"we met Dr. Okafor at noon {uncued_text}"
    docs = documents(
        spark, [uncued_text, cued_text, "", uncued_text, cued_text]
    ).coalesce(1)
    redacted_text = cued_text.replace("Okafor", "[NAME]")
    redacted_df = redact_personal_data(docs, tagger)
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([uncued_text, redacted_text, "", uncued_text, redacted_text])
    )


def test_batch_featurization_matches_per_word_featurization():
    fragments = [
        *"aX9_.'(«-İΣßǅⒶﬁ²٣中𝐀😀\0\x1c\x85\xa0\u0301\u2028",
        "",
        "'s",
        "’S",
        "Dr",
        "ΟΣ",
        "99",
    ]
    words = re.findall(WORD, " ".join(map("".join, product(fragments, repeat=3))))
    features = {feature for word in words for feature in pii._features(word)[1:]}
    features |= {
        pii._features(word)[0] for word in ("99", "x", "xx.", "ΟΣ", "İ", "ßa", ".")
    }
    feature_ids = {
        feature: feature_id for feature_id, feature in enumerate(sorted(features), 1)
    }

    def compute_skip_key(word):
        stripped = word.strip(pii._PUNCTUATION)
        normalized = unicodedata.normalize(
            "NFKD", re.sub("['’]s$", "", stripped.casefold())
        )
        key = zlib.crc32("".join(filter(str.isalnum, normalized)).encode()) | 1
        return key if stripped[:1].isupper() or re.search(r"\d", stripped) else 0

    for batch in (words, ["plain"], ["..."]):
        actual_ids, skip_keys = pii._WordFeaturizer(feature_ids).describe(
            pa.array(batch)
        )
        assert actual_ids.tolist() == [
            [feature_ids.get(feature, 0) for feature in pii._features(w)] for w in batch
        ]
        assert skip_keys.tolist() == list(map(compute_skip_key, batch))


def test_unseen_words_are_not_featurized_individually(tagger):
    text = " ".join(map("".join, product("QЖ", *["zqжé"] * 5)))
    with patch.object(pii, "_features", wraps=pii._features) as spy:
        find_pii_matches(text, tagger)
    assert spy.call_count <= 2


def test_spans_stay_aligned_with_null_empty_and_duplicate_texts(tagger):
    detector = PiiDetector(tagger.feature_ids, vars(tagger.crf))
    text_with_name = "ask Dr. Okafor now"
    for blank_texts in ([], [None], ["", " \n"]):
        assert detector(pa.array(blank_texts, pa.string())) == [[]] * len(blank_texts)
    assert (
        detector(pa.array([text_with_name, None, text_with_name, "..."]))
        == [[("name", 8, 14)], []] * 2
    )


def test_context_does_not_leak_between_texts(tagger):
    texts = ["ask Dr. Okafor and Dr.", "", "Okafor went there"]
    spans = PiiDetector(tagger.feature_ids, vars(tagger.crf))(pa.array(texts))
    assert spans == [[("name", 8, 14)], [], []]


def test_meets_held_out_precision_and_recall_without_flagging_clean_text(tagger):
    rng, detector = Random(1), PiiDetector(tagger.feature_ids, vars(tagger.crf))
    texts, annotated_spans = zip(
        *(generate_annotated_example(prose(n), rng) for n in range(1000, 1400))
    )

    def get_tagged_positions(spans_by_text):
        return {
            (n, kind, position)
            for n, spans in enumerate(spans_by_text)
            for kind, start, end in spans
            for position in range(start, end)
            if kind in ("name", "address", "secret")
        }

    predicted = get_tagged_positions(detector(pa.array(texts)))
    expected = get_tagged_positions(annotated_spans)
    assert len(predicted & expected) >= 0.95 * len(predicted)
    assert len(predicted & expected) >= 0.85 * len(expected)
    assert not any(detector(pa.array(map(prose, range(2000, 2400)))))


def test_tagger_trains_on_annotated_rows(spark):
    texts = [f"{prose(n, 9)} pin x{n:03d} go" for n in range(300)]
    rows = [(text, [("secret", len(text) - 7, len(text) - 3)]) for text in texts]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = Tagger.from_annotated(spark.createDataFrame([*rows, (None, None)], schema))
    assert find_pii_matches("the pin x999 go", tagger) == [("secret", "x999")]


def test_scans_full_text_of_every_row(spark, tagger):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, f"{LONG_TEXT} a@b.example"),
        *[(None, "1.2.3.4")] * 2,
    ]
    result_rows = find_personal_data(documents(spark, rows), tagger).collect()
    end = len(LONG_TEXT) + 12
    assert len(result_rows) == len(rows)
    assert sorted((row.spans, row.doc_id or 0) for row in result_rows if row.spans) == [
        ([("email", end - 11, end)], 50),
        *[([("ip", 0, 7)], 0)] * 2,
    ]
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_redaction_changes_only_pii_spans_and_length_column(spark, tagger):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"pay {CARD_NUMBER} to me@10.0.0.1 now": "pay [CARD] to [EMAIL] now",
        'set token = "5f3a9c0d7e214b68a1c2" and go': 'set token = "[SECRET]" and go',
        "so Mary Quill lives at 12 Elm Road, they say": "so [NAME] lives at [ADDRESS], they say",
    }
    docs = documents(spark, list(cases)).withColumn("n_chars", F.lit(-1).cast("long"))
    redacted_df = redact_personal_data(docs, tagger, "n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_tuples(redacted_df.drop("text", "n_chars")) == collect_tuples(
        docs.drop("text", "n_chars")
    )
    assert collect_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        (n, new, -1 if new == old else len(new))
        for n, (old, new) in enumerate(cases.items())
    ]
