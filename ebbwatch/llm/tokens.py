"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbwatch.errors import SettingsError
from ebbwatch.llm.arrays import binary_array, counts_to_offsets
from ebbwatch.llm.texts import TextBatch

# Operators output token ids as ``binary`` values packed with this dtype.
ID_TYPE = np.dtype("<u4")

# More text per call means fewer distinct words to look up per byte.
ENCODING_PIECE_BYTES = 4 << 20
# Size limit of each Python worker's word-to-ids cache: about 800,000 words.
REMEMBERED_BYTES = 36 << 20
_STRINGS_PER_CALL = 4096

# Leading UTF-8 bytes of control characters and Unicode whitespace.
_MAYBE_BLANK = (*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF)

# Exclusive upper bound of the Latin, Greek and Cyrillic code points.
_ALPHABETS_END = 0x530

# Tokenizer steps known to process a word independently of its context.
_LETTERWISE_STEPS = ({"type": "NFC"}, {"type": "Lowercase"})
_SQUEEZE_BLANKS = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_DROPPING_BLANKS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Encoder:
    """A text encoder backed by a vocabulary file that must exist at ``path`` on every executor.

    If set, ``end_id`` is appended to each document. No other special tokens are added.
    """

    path: str
    end_id: int | None = None

    @classmethod
    def named(
        cls, name: str, end_id: int | None = None, folder: str | None = None
    ) -> Encoder:
        """Create an encoder for the file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
        return cls(os.path.join(folder, name), end_id)

    def largest_id(self) -> int:
        """Return an inclusive upper bound on the token ids that ``encode`` produces."""
        return max(_load_tokenizer(self.path).largest_id, self.end_id or 0)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty text."""
        ids, offsets = _load_tokenizer(self.path).encode(TextBatch.of(column))
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())
        config = json.loads(self._tokenizer.to_str())
        can_cache_words = _supports_word_caching(config)
        self._opens_word = np.full(256, can_cache_words)
        self._opens_word[list(_MAYBE_BLANK)] = False
        self._closes_word = np.zeros(256, bool)
        self._closes_word[list(string.punctuation.encode())] = can_cache_words
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            self._opens_word[token_bytes[0]] = self._closes_word[token_bytes] = False
        self._spelling = self._spell_letters() if can_cache_words else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch

    @functools.cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        data, word_offsets = texts.data, self._cuts(texts)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = TextBatch.of(self._ids_of(words.dictionary).take(words.indices))
        offsets = (
            encoded.bounds[np.searchsorted(word_offsets, texts.bounds)]
            // ID_TYPE.itemsize
        )
        return encoded.data.view(ID_TYPE), offsets

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return byte offsets that are token boundaries regardless of the wider context.

        Boundaries fall before a space and on both sides of a newline when a word follows, and
        between a letter and punctuation.
        """
        data = texts.data
        is_split = np.zeros(len(texts.data) + 1, bool)
        seps = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        seps = seps[self._opens_word[data[seps + 1]]]
        is_split[seps] = is_split[seps[data[seps] == 0x0A] + 1] = is_split[
            texts.bounds
        ] = True
        is_letter = texts.between(ord("a"), ord("z")) | texts.between(
            ord("A"), ord("Z")
        )
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_split[1:-1]) + 1
        )
        is_split[word_ends[self._closes_word[data[word_ends]]]] = True
        return np.flatnonzero(is_split)

    def _spell_letters(self) -> dict[int, str]:
        """Map a leading space and each letter that does not split a word to its model input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        pieces_by_code = {
            ord(letter): pre_tokenize(f"{letter}a") for letter in [" ", *letters]
        }
        return {
            code: pieces[0][:-1]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        }

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing only the cache misses."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        new = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(new))
        batches = (
            new.slice(i, _STRINGS_PER_CALL)
            for i in range(0, len(new), _STRINGS_PER_CALL)
        )
        words = pa.concat_arrays([self._words, new])
        ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        # Frequent words tend to appear early, so eviction keeps the older half of the cache.
        limit = (
            len(words)
            if words.nbytes + ids.nbytes <= REMEMBERED_BYTES
            else len(matches) // 2
        )
        self._words, self._ids = words[:limit], ids[:limit]
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Letter-only words go directly to the model, a much faster path."""
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        plain_matches = list(map(self._is_plain, strings))
        fallback_texts = [
            text for text, is_plain in zip(strings, plain_matches) if not is_plain
        ]
        encoded = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids_per_word = [
            (
                [t.id for t in tokenize(text.translate(char_map))]
                if is_plain
                else next(encoded).ids
            )
            for text, is_plain in zip(strings, plain_matches)
        ]
        ids = np.fromiter(itertools.chain.from_iterable(ids_per_word), ID_TYPE)
        return binary_array(ids, counts_to_offsets(list(map(len, ids_per_word))))


_load_tokenizer = functools.lru_cache(maxsize=2)(_CachingTokenizer)


def _flatten_steps(stage: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into a list of individual steps."""
    if stage and stage["type"] == "Sequence":
        children = stage.get("normalizers") or stage.get("pretokenizers") or []
        return [step for child in children for step in _flatten_steps(child)]
    return [stage] if stage else []


def _supports_word_caching(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    if not steps or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return False
    split_steps = [step for step in steps[:-1] if step not in _LETTERWISE_STEPS]
    expected_steps = (
        [] if steps[-1]["use_regex"] else [_SQUEEZE_BLANKS, _SPLIT_DROPPING_BLANKS]
    )
    return split_steps == expected_steps and all(
        re.fullmatch(r"[<\[][!-~]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
