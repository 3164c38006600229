import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from burstlens.llm.documents import (
    BATCH_BYTES,
    configure_arrow_batch_size,
    iter_text_slices,
)
from burstlens.llm.words import EncodedWords, word_hashes

PARTS = [*" \t\n\x0b\x0c\r\x00\x1c\xa0aé", "a" * 8, "a" * 31]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS)).map("".join))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_splitting_is_consistent_and_hashes_match_only_for_equal_words(texts):
    words_by_text = [re.findall("[^ \t-\r]+", text) for text in texts]
    expected = sum(words_by_text, [])
    column = pa.array(["skipped", *texts])[1:]
    words, (hashes, offsets) = EncodedWords.split(column), word_hashes(column)
    assert words.distinct[words.codes].tolist() == expected
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, words_by_text))
    assert offsets.tolist() == words.bounds.tolist()
    assert len(set(hashes)) == len(set(zip(hashes, expected))) == len(set(expected))


def test_slices_batches_by_byte_size_without_splitting_texts():
    batch = pa.record_batch(
        {"text": ["aa", None, "bb", "c", "longer than a slice", ""]}
    )
    assert [
        len(batch_slice)
        for batch_slice in iter_text_slices([batch, batch[:0]], max_bytes=4)
    ] == [3, 1, 1, 1]


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(BATCH_BYTES)
    session.conf.set(config_key, "1g")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1g"
