import json

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from flowatlas.llm.tokenizing import Tokenizer

FRAGMENTS = [*"aZ1'.,!  \n\n\t\ré\u0301Σςİ\u00a0\u0085\u2003日😀\x00"]
FRAGMENTS += ["'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def encode_to_lists(tokenizer, texts):
    token_ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids[i].tolist() for i in range(len(token_ids))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.read(name)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)

    @settings(deadline=None, database=None, derandomize=True, max_examples=600)
    @given(TEXTS)
    def check(texts):
        assert encode_to_lists(tokenizer, texts) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    check()


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(Tokenizer.read("byte_bpe_50k.json").content)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer = Tokenizer("tokenizers", json.dumps(config).encode())
    assert encode_to_lists(tokenizer, ["a b"]) == encode_to_lists(tokenizer, ["c"])


def test_sentencepiece_encoding_matches_reference_tokenizer():
    tokenizer = Tokenizer.read("piece_bpe_32k.model")
    texts = ["", "Hello,  wörld 😀"]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer.content
    )
    assert encode_to_lists(tokenizer, texts) == reference_tokenizer.encode(texts)


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.read("byte_bpe_50k.tiktoken")
