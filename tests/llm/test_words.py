"""Tests for batched word tokenization, checked against a regex reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.words import TextBatch
from playmart.llm.workers import ROW_BYTES, rebatch_by_size
from tests.llm.support import lowered, words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "B", "é", "\x00", " ", "\n", "\v", " ", "abcdefgh", "x" * 31]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokens_match_regex_reference_and_hash_consistently(texts):
    tokens = (
        TextBatch.of(pa.array(["before", *texts], pa.string())[1:]).lowered().words()
    )
    expected = [word.encode() for text in texts for word in words(lowered(text))]
    assert tokens.counts.tolist() == [len(words(text)) for text in texts]
    assert tokens.texts.slices(tokens.starts, tokens.ends) == expected
    assert (
        len(set(zip(expected, tokens.hashes)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )

    normalized = tokens.single_spaced()
    assert (
        normalized.hashes.tolist() == tokens.hashes.tolist()
        and normalized.counts.tolist() == tokens.counts.tolist()
    )
    assert normalized.texts.data.tobytes().strip(b" ") == b" ".join(expected)


@given(st.lists(st.integers(0, 900), max_size=30), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_rebatches_by_byte_size_regardless_of_input_batch_size(
    lengths, input_batch_size
):
    table = pa.table(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    batches = [
        list(map(len, batch["text"].to_pylist()))
        for batch in rebatch_by_size(table.to_batches(input_batch_size), 1000)
    ]
    assert sum(batches, []) == lengths
    assert all(
        sum(batch[:-1]) + ROW_BYTES * (len(batch) - 1) < 1000 for batch in batches
    )
    assert all(sum(batch) + ROW_BYTES * len(batch) >= 1000 for batch in batches[:-1])
