import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from tests.comparison import bag, create_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wardlens.llm import bpe, queries
from wardlens.llm.arrays import get_string_buffers

TEXT_FRAGMENTS = st.sampled_from(
    [
        *" '\n\t\xa0\x85\x1c!aAsStdm7²é家😀<|",
        "  ",
        "'s",
        "'re",
        "ll",
        "ve",
        "<|endoftext|>",
        "endoftext|>",
        "aaa",
        "the",
    ]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=600)
@given(TEXTS)
def test_encode_matches_tokenizers_library(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=20))
def test_decode_matches_tokenizers_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_splits_word_at_byte_pair_absent_from_vocabulary(codec, library):
    assert not any("qj" in token for token in library.get_vocab())
    assert codec.cuts(*get_string_buffers(pa.array(["iraqjob"]))).tolist() == [0, 4, 7]


def test_round_trip_handles_edge_cases_and_empty_input(spark, codec, library):
    rows = bpe.round_trip(documents(spark, EDGE_CASE_ROWS), codec).collect()
    assert Counter((doc_id, tuple(ids), text) for doc_id, ids, text in rows) == Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.round_trip(documents(spark, []), codec).isEmpty()


def test_handles_null_ids_and_invalid_utf8(spark, codec):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 10**9, 65],)]
    )
    assert bag(ids_df.select(bpe.decode(col("ids"), codec))) == {("",): 2, ("ab",): 1}
    invalid_utf8 = unhex(lit("61ff62")).cast("string")
    assert spark.range(1).select(
        bpe.decode(bpe.encode(invalid_utf8, codec), codec)
    ).first() == ("a\ufffdb",)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_match_reference(spark, tiny_export, library):
    def expected_row(doc):
        ids = library.encode(doc["text"]).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    docs = pq.read_table(f"{tiny_export}/documents.parquet").to_pylist()
    assert bag(queries.token_digests(spark, tiny_export)) == Counter(
        map(expected_row, docs)
    )
