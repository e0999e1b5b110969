"""Convert batches of texts to token ids with a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from flowatlas.llm.batches import RaggedArray

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger chunks contain more repeated words, so this is much larger than the chunk size of other kernels.
ENCODING_CHUNK_BYTES = 1 << 20
# Each worker caches token ids for the first words it sees, which include all frequent ones, up to this size.
_CACHE_BYTES = 1 << 23
_WORDS_PER_CALL = 2048

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Tokenizer steps that never cross the word boundaries produced by ``split_into_words``.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that holds its file's contents, so executors do not need a copy of the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Read a ``.json`` or ``.model`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not folder:
            raise ValueError(
                f"Pass the folder of {name} or set {TOKENIZER_DIR_ENV_VAR}."
            )
        path = Path(folder, name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} must end in one of {sorted(_LIBRARIES)}.")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of everything that can affect token ids: the file, the library and its version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as uint32 token ids, without added special tokens, truncation or padding."""
        return self._encoder(texts)

    def __getstate__(self) -> dict:
        return {"library": self.library, "content": self.content}

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], RaggedArray]:
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _to_ragged_array(
                processor.encode(texts.to_pylist(), num_threads=1)
            )
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        if _supports_per_word_encoding(json.loads(self.content)):
            return _CachedWordEncoder(model)
        return lambda texts: _to_ragged_array(
            [
                model.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of words and the index of each text's first word.

    Splits occur before a space or line feed that follows a visible character, and before a comma or period that
    follows a letter. Only ASCII and two-byte characters are considered: a missed split just gives a longer word.
    """
    data = RaggedArray.of_bytes(texts)
    padded = np.concatenate([np.zeros(2, np.uint8), data.values, np.zeros(1, np.uint8)])
    lead_byte = padded[:-2]
    prev_byte = padded[1:-1]
    byte = padded[2:]
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = follows_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary |= follows_letter & ((byte == ord(",")) | (byte == ord(".")))
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data.values)
    )
    return words, np.searchsorted(boundaries, data.offsets)


class _CachedWordEncoder:
    """An encoder that caches token ids per word and calls the much slower tokenizer library only on cache misses."""

    def __init__(self, model: tokenizers.Tokenizer):
        self._model = model
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, texts: pa.Array) -> RaggedArray:
        words, text_offsets = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets])

    def _look_up(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if max(ids.nbytes, self._words.nbytes + misses.nbytes) <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(slots)

    def _encode(self, words: pa.Array) -> pa.Array:
        encoding = self._model.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    splitter, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step == _BYTE_MAPPING for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(map(_may_span_word_boundary, config["added_tokens"]))
    )


def _may_span_word_boundary(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return is_context_sensitive or not set(added_token["content"]).isdisjoint(" \n,.")


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lists(pa.array(ids, pa.large_list(pa.uint32())))
