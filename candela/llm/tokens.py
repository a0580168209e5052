"""Byte-pair encoding of whole texts, cut where no token can reach across.

Two neighbouring bytes that never stand next to each other inside any token of a vocabulary mark
a certain cut: no merge joins them. Texts are split at these cuts, each distinct fragment is
encoded once, and the ids are put together again. Most fragments are single words that come back
over and over, and a text of any length is encoded in small parts.
"""

from __future__ import annotations

import functools
import json
import unicodedata
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from candela.llm.words import chunks, hash_words, utf8

KEPT_FRAGMENTS = 500_000
KEPT_BYTES = 32 << 20
_FRAGMENTS_AT_ONCE = 500_000

# How byte-level tokenizers split texts into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Last bytes of the UTF-8 forms of white space: \t to \r, \x1c to space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_SPACE_ENDS = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the tokens of byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(config: dict) -> dict[int, bytes]:
    """The bytes of each token id of a byte-level tokenizer's configuration."""
    alphabet = byte_alphabet()
    out = {i: bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode()
           for t, i in config["model"]["vocab"].items()}
    return out | {t["id"]: t["content"].encode() for t in config["added_tokens"]}


def certain_cuts(config: dict) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether texts can be cut between them.

    A vocabulary whose tokens mark word ends is cut before a space, and between a letter and the
    punctuation behind it, where words always end. For the others, white
    space must not end a fragment and an apostrophe must not touch a cut, as the pattern that
    splits words looks at what follows them. Fragments begin with whole characters.
    """
    cuts = np.zeros((256, 256), bool)
    if config["model"].get("end_of_word_suffix"):
        cuts[:, 0x20] = True
        letters = [b for b in range(128) if chr(b).isalpha()]
        cuts[np.ix_(letters, list(b".,;:!?"))] = True
    else:
        cuts[:] = True
        for token in token_bytes(config).values():
            b = np.frombuffer(token, np.uint8)
            cuts[b[:-1], b[1:]] = False
        cuts[ord("'"), :] = cuts[:, ord("'")] = False
        cuts[:, 0x80:0xC0] = False
    cuts[_SPACE_ENDS, :] = False
    return cuts.ravel()


def fragment_encoding(config: dict) -> Callable[[str], list[int]] | None:
    """The same merges in a form that encodes short fragments faster, for the vocabularies that allow it.

    They number their tokens in the order of their merges. The end of a word is written as U+0000,
    so fragments that hold this character need the tokenizer itself.
    """
    model, split = config["model"], config["pre_tokenizer"] or {}
    end = model.get("end_of_word_suffix")
    first = 512 if end else 256
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    if any(model["vocab"][a + b] != first + i for i, (a, b) in enumerate(merges)):
        return None
    added = {t["id"] for t in config["added_tokens"]}
    if not end:
        if config["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            return None
        ranks = {b: i for i, b in token_bytes(config).items() if i not in added}
        return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    normal = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
    if normal != ["NFC", "Replace", "Lowercase"] or split["pretokenizers"][0]["type"] != "Split":
        return None
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in t.removesuffix(end)) + b"\0" * t.endswith(end): i
             for t, i in model["vocab"].items() if i not in added}
    ranks[b"\0"] = max(ranks.values()) + 1 + len(added)
    words = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"])
    merged = tiktoken.Encoding("ended-words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: merged("".join(w + "\0" for w in words.findall(unicodedata.normalize("NFC", text).lower())))


def distinct_fragments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each distinct fragment, and for every fragment which of those it equals.

    Fragments are told apart by their hashes, and then compared byte by byte with the one that
    stands for them. Should two hashes ever clash, each fragment stands for itself.
    """
    _, first, which = np.unique(hash_words(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
    sizes, model = ends - starts, first[which]
    if (sizes == sizes[model]).all() and len(starts):
        shift = np.repeat(starts - starts[model], sizes)
        if (data[starts[0]:ends[-1]] == data[np.arange(starts[0], ends[-1]) - shift]).all():
            return first, which
    return np.arange(len(starts)), np.arange(len(starts))


class FragmentEncoder:
    """Encodes texts as the tokenizer of a JSON file does, without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = certain_cuts(config)
        self.encode_fragment = fragment_encoding(config)
        # A sigma's small form depends on its place in the word only where texts are lowered as a whole.
        self.special = regex.compile("|".join(map(regex.escape, ["\0", "\u03a3", *(t["content"] for t in config["added_tokens"])])))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_bytes = 0
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _encode_new(self, fragments: list[bytes]) -> list[list[int]]:
        texts, library = [f.decode() for f in fragments], self.tokenizer
        if not self.encode_fragment:
            return [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        return [library.encode(t, add_special_tokens=False).ids if self.special.search(t) else self.encode_fragment(t) for t in texts]

    def _learn(self, fragments: list[bytes]) -> None:
        ids = self._encode_new(fragments)
        n, sizes = len(self.known), np.fromiter(map(len, ids), np.int64, len(ids))
        used = int(self.ends[n])
        ends = used + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros(int(ends[-1]), np.int32)]
        if n + len(ids) >= len(self.ends):
            self.ends = np.r_[self.ends, np.zeros(n + len(ids), np.int64)]
        self.ids[used:ends[-1]] = np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum()))
        self.ends[n + 1:n + 1 + len(ids)] = ends
        self.known.update(zip(fragments, range(n, n + len(ids))))
        self.known_bytes += sum(map(len, fragments))

    def _encode_fragments(self, fragments: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``fragments[which]`` in a row, and how many each has."""
        if len(self.known) > KEPT_FRAGMENTS or self.known_bytes > KEPT_BYTES:
            self._forget()
        at = list(map(self.known.get, fragments))
        if None in at:
            self._learn(list(dict.fromkeys(f for f, i in zip(fragments, at) if i is None)))
            at = list(map(self.known.__getitem__, fragments))
        at = np.array(at, np.int64)[which]
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin; null counts as empty."""
        parts, counts = [np.zeros(0, np.int32)], []
        for _, some in chunks(texts):
            data, bounds = utf8(some)
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
            cut[bounds] = True
            at = np.flatnonzero(cut)
            raw, sizes = data.tobytes(), [np.zeros(0, np.int64)]
            for i in range(0, len(at) - 1, _FRAGMENTS_AT_ONCE):
                own = at[i:i + _FRAGMENTS_AT_ONCE + 1]
                first, which = distinct_fragments(data, own[:-1], own[1:])
                ids, n = self._encode_fragments([raw[a:b] for a, b in zip(own[first].tolist(), own[first + 1].tolist())], which)
                parts.append(ids)
                sizes.append(n)
            total = np.r_[0, np.cumsum(np.concatenate(sizes))]
            counts.append(np.diff(total[np.searchsorted(at, bounds)]))
        return np.concatenate(parts), np.r_[0, np.cumsum(np.concatenate(counts or [np.zeros(0, np.int64)]))]


@functools.lru_cache(2)
def encoder(path: str) -> FragmentEncoder:
    """The worker's own encoder for a tokenizer file, kept between batches."""
    return FragmentEncoder(path)


@functools.lru_cache(2)
def _decoding_table(path: str) -> dict[int, bytes]:
    with open(path, encoding="utf-8") as f:
        return token_bytes(json.load(f))


def encode_text(text: Column, tokenizer_file: str) -> Column:
    """The token ids (``array<int>``) of a text column; null and empty texts have none.

    ``tokenizer_file`` is a tokenizer's JSON file that every worker can open.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(tokenizer_file).encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
    return encode(text)


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of byte-level token ids, special tokens included.

    Bytes that are not valid UTF-8 become U+FFFD; null gives an empty text.
    """
    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        table = _decoding_table(tokenizer_file)
        return pa.array([b"".join(map(table.__getitem__, own.tolist())).decode("utf-8", "replace")
                         for own in id_arrays(arrays)], pa.string())
    return decode(ids)


def id_arrays(arrays: pa.Array):
    """Each row's ids as a NumPy array; null counts as empty."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return (values[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends)) if len(arrays) else iter(())


def crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


@F.arrow_udf(LongType())
def ids_crc32(arrays: pa.Array) -> pa.Array:
    """:func:`crc32` of a column of id arrays."""
    return pa.array([crc32(own) for own in id_arrays(arrays)], pa.int64())
