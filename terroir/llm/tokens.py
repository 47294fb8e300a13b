"""Batch tokenization that matches the output of the `tokenizers` library with `add_special_tokens=False`.

A byte-level BPE never merges across a space that starts a word, so texts are split there and each distinct chunk is
encoded once. Simple words use `tiktoken`, which applies the same merges several times faster. All other chunks and
tokenizer types fall back to `tokenizers`.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from terroir.llm.words import binary_array, sizes_to_offsets, flatten_to_bytes

# The byte-level BPE pre-tokenization pattern.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words in Latin, Greek or Cyrillic script, whose letters are the same in every Unicode version in use.
_SIMPLE_WORD_PATTERN = r"^ [!-~\x{C0}-\x{4FF}][\x00-\x{4FF}]{0,80}$"
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """An encoder built from the contents of a `tokenizers` JSON file, with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int32)
            self._starts_word = np.ones(256, bool)
            self._starts_word[
                _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
            ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Nulls are treated as empty."""
        if self._merger is None:
            encoded = self._encode_any(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.large_string())).take(
            chunks.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        is_simple_word = pc.match_substring_regex(chunks, _SIMPLE_WORD_PATTERN)
        for token in self._added:
            is_simple_word = pc.and_not(
                is_simple_word, pc.match_substring(chunks, token)
            )
        fallback_ids = self._encode_any(chunks.filter(pc.invert(is_simple_word)))
        encoded = pa.concat_arrays(
            [fallback_ids, self._encode_ordinary(chunks.filter(is_simple_word))]
        )
        return encoded.take(pc.subtract(pc.rank(is_simple_word, tiebreaker="first"), 1))

    def _encode_ordinary(self, words: pa.Array) -> pa.LargeListArray:
        """Encode all words as one string, then split the ids by word using each token's byte length."""
        data, offsets = flatten_to_bytes(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_any(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.tolist()
            ),
            _TOKEN_IDS_TYPE,
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on `_SPLIT_PATTERN` and applies byte-level merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merged_ids == sorted(merged_ids) and len(regular_tokens) == 256 + len(
        merged_ids
    )


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to ids. Visible Latin-1 characters encode themselves; U+0100 onwards encode the other bytes."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in vocabulary.keys() - added_tokens
    }
