"""Token ids for many texts, from a `tokenizers` file."""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlayers.llm.words import as_list, lengths_to_offsets, slice_by_offsets

_MAX_REMEMBERED_BYTES = 24 * 2**20
_WORDS_PER_CALL = 64
# The first bytes of all white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Whether no token spans two words, and the tokens spell out exactly the bytes of a text."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _is_blank(raw: np.ndarray) -> np.ndarray:
    return (raw == ord(" ")) | (raw == ord("\n"))


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of an unsliced array of large binaries."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    Byte-level BPE encodes a word the same way wherever it stands. With such a tokenizer each word
    is encoded once and remembered, which is several times faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_bpe(json.loads(definition))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode() for token in added]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.begins_word = np.arange(256) > 32
        self.begins_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts` in a row, and the offsets of each text's ids."""
        data = b"".join(texts)
        if not data or not self.by_word or any(token in data for token in self.added):
            return self._encode_whole(texts)
        edges = lengths_to_offsets(list(map(len, texts)))
        cuts = self._cuts(np.frombuffer(data, np.uint8), edges)
        words = slice_by_offsets(data, cuts).dictionary_encode()
        places = self._places(words.dictionary)
        ids, offsets = _get_binary_buffers(
            self.known_ids.take(places[words.indices.to_numpy()])
        )
        return ids.view("<u4"), offsets[np.searchsorted(cuts, edges)] // 4

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the different `words` are among the known ones, after learning the new."""
        if self.known_words.nbytes + self.known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # The commonest words came first, so the older half is the one worth keeping.
            older = slice(len(self.known_words) // 2)
            self.known_words, self.known_ids = (
                self.known_words[older],
                self.known_ids[older],
            )
        found = pc.index_in(self.known_words, words)
        places = np.full(len(words), -1)
        places[found.drop_null().to_numpy()] = pc.indices_nonzero(found.is_valid())

        raw, offsets = _get_binary_buffers(words)
        first = raw[offsets[:-1]]
        second = raw.take(offsets[:-1] + 1, mode="clip")
        has_blank = _is_blank(first) & self.begins_word[second] & (np.diff(offsets) > 1)
        # Words that begin with their own blank can be joined, and so share a call.
        for group, per_call in ((has_blank, _WORDS_PER_CALL), (~has_blank, 1)):
            if len(new := np.flatnonzero(group & (places < 0))):
                places[new] = len(self.known_words) + np.arange(len(new))
                self._learn(words.take(new), per_call)
        return places

    def _cuts(self, raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Places at which the tokenizer's own pattern splits too, whatever surrounds them.

        Besides the texts' `edges`, these are before the last space or line break ahead of a word,
        and before a stop or comma that follows a small letter.
        """
        is_cut = np.zeros(len(raw) + 1, bool)
        blanks = np.flatnonzero(_is_blank(raw[:-1]))
        is_cut[blanks[self.begins_word[raw[blanks + 1]]]] = True
        is_cut[edges[edges > 0] - 1] = False
        before = np.flatnonzero((raw[1:] == ord(".")) | (raw[1:] == ord(",")))
        is_cut[before[(raw[before] >= ord("a")) & (raw[before] <= ord("z"))] + 1] = True
        is_cut[edges] = True
        return np.flatnonzero(is_cut)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core; the tokenizer's own threads would only take those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self.tokenizer.encode_batch_fast
        lists = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        ids = np.fromiter(itertools.chain.from_iterable(lists), "<u4")
        return ids, lengths_to_offsets(list(map(len, lists)))

    def _learn(self, words: pa.Array, per_call: int) -> None:
        raw, edges = _get_binary_buffers(words)
        ids, _ = self._encode_whole(
            as_list(slice_by_offsets(raw, np.append(edges[:-1:per_call], edges[-1])))
        )
        cuts = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), edges)
        self.known_words = pa.concat_arrays([self.known_words, words])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, slice_by_offsets(ids, 4 * cuts)]
        )
