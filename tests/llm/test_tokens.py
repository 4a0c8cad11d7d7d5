"""Test that encoding deduplicated fragments matches the libraries' token IDs for whole texts."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbstone.llm.tokens import Tokenizer, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0" + "".join(map(chr, [0x1680, 0x2003, 0x3000]))
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\x7f'.<@[`{07éя字😀",
    "  ",
    "a",
    "Z",
    "ll",
    "s",
    "the",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def encoder(request, spark):
    return Tokenizer(spark, vocabulary_path(request.param)).encoder_factory()()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | TEXT_STRATEGY | st.text(max_size=8), max_size=8))
@example(EDGE_CASE_TEXTS[:-1])
@example(["", None, "some words " * 100_000, ""])
def test_fragment_encoding_matches_whole_text_encoding(encoder, texts):
    encoded = encoder(pa.array(["cut off", *texts], pa.string())[1:]).lists()
    assert [ids.tolist() for ids in encoded] == [
        list(encoder.encode_text(t or "")) for t in texts
    ]


def test_custom_pre_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    encoder = Tokenizer(spark, str(path)).encoder_factory()()
    expected = tokenizers.Tokenizer.from_file(str(path)).encode("one, two").ids
    assert encoder(pa.array(["one, two"])).values.tolist() == expected
