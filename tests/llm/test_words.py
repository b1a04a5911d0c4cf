import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlens.llm.tasks import slice_by_bytes
from wardlens.llm.words import NOT_ALPHANUMERIC, WHITESPACE, TokenizedTexts

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "abcdefgh",
        "é",
        "É",
        "😀",
        "7",
        " ",
        "\n",
        "\x0b",
        "\x00",
        "\xa0",
        "-",
        "_",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_and_shingles_match_regex_reference(texts, separators):
    tokenized = TokenizedTexts(
        pa.array(["cut off", *texts], pa.string())[1:], separators
    )
    expected_tokens = [
        re.findall(PATTERNS[separators], (text or "").encode().lower())
        for text in texts
    ]
    assert tokenized.counts.tolist() == list(map(len, expected_tokens))
    assert tokenized.strings().to_pylist() == sum(expected_tokens, [])

    expected_shingles = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in expected_tokens
    ]
    hashes, offsets = tokenized.shingles(3)
    assert [stop - start for start, stop in zip(offsets, offsets[1:])] == list(
        map(len, expected_shingles)
    )
    assert (
        len(set(zip(hashes, sum(expected_shingles, []))))
        == len(set(hashes))
        == len(set(sum(expected_shingles, [])))
    )


def test_slice_by_bytes_respects_limit_without_splitting_texts():
    texts = ["a" * 10] * 50 + ["b" * 1000] + ["c"] * 5
    chunks = list(slice_by_bytes([pa.array(texts)], limit=100))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)
