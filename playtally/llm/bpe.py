"""Byte-level BPE as a streaming transducer with bounded lookahead.

Text to the right of a token can only change it through a chain of merges of increasing rank, so a merge
list has a finite *lookahead*: a token that ends this many bytes before the end of the input read so far
is stable (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits stable
tokens and drops them from its buffer, so memory use is bounded regardless of text or word length.
"""

import codecs
import hashlib
import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from playtally.llm.support import to_list_array, text_or_empty, with_arrow_columns

# The pattern byte-level tokenizers use to split text into pieces. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_SIZE = 1 << 14
_CACHED_PIECES, _CACHED_PIECE_CHARS = 450_000, 40


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: token bytes, merge ranks (``ranks[left][right]``) and special tokens."""

    tokens: dict[int, bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    lookahead: int
    specials: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_merges(
        cls, ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "Vocabulary":
        """Build a model from token ``ids`` and ``merges``. Every byte must have an id."""
        ranks = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (left, right) in enumerate(merges):
            ranks[ids[left]][ids[right]] = rank
        return cls(
            tokens={token_id: token for token, token_id in ids.items()},
            byte_ids=[ids[bytes([byte])] for byte in range(256)],
            ranks=ranks,
            merged_ids=[ids[left + right] for left, right in merges],
            lookahead=compute_lookahead_bytes(merges),
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Executors receive the model from the driver and do not read the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        is_byte_bpe = (
            pretokenizer.get("type") == "ByteLevel"
            and pretokenizer.get("use_regex", True)
            and model["type"] == "BPE"
        )
        if (
            not is_byte_bpe
            or pretokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        alphabet = _byte_alphabet()
        token_bytes = {
            name: name.translate(alphabet).encode("latin-1")
            for name in model["vocab"]
            if name not in specials
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {token: model["vocab"][name] for name, token in token_bytes.items()}
        return cls.from_merges(
            ids, [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        )._with(specials)

    def with_specials(self, texts: Iterable[str]) -> "Vocabulary":
        """Return a copy with additional special tokens, assigned the next available ids."""
        new_specials = [
            text for text in dict.fromkeys(texts) if text not in self.specials
        ]
        return self._with(
            {
                text: token_id
                for token_id, text in enumerate(new_specials, max(self.tokens) + 1)
            }
        )

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short byte sequence by repeatedly merging the leftmost lowest-rank pair."""
        merge_ranks = self.ranks
        merged_ids = self.merged_ids
        no_merge_rank = len(self.merged_ids)
        ids = [*map(self.byte_ids.__getitem__, data)]
        ranks = [
            merge_ranks[left].get(right, no_merge_rank) for left, right in pairwise(ids)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = merged_ids[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = merge_ranks[ids[pos - 1]].get(merged_id, no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = merge_ranks[merged_id].get(ids[pos + 1], no_merge_rank)
        return ids

    def _with(self, specials: dict[str, int]) -> "Vocabulary":
        tokens = self.tokens | {
            token_id: text.encode() for text, token_id in specials.items()
        }
        return replace(self, tokens=tokens, specials=self.specials | specials)


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    The unstable suffix starts at the end of the known bytes. In rank order, each merge extends it over
    the merge's left token if its right token could sit at the suffix boundary: that is, if the right
    token is, or was built by extending, the last token to become unstable. The longest such chain
    bounds the suffix length.
    """
    left_parent: dict[bytes, bytes | None] = {
        bytes([byte]): None for byte in range(256)
    }
    unstable_lengths: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        if (
            left not in left_parent
            or right not in left_parent
            or left + right in left_parent
        ):
            raise ValueError(
                "every token must come from one merge, of tokens that earlier merges made"
            )
        left_parent[left + right] = left
        suffix_length, prefix = 0, right
        while prefix is not None:
            suffix_length = max(suffix_length, unstable_lengths[prefix])
            prefix = left_parent[prefix]
        unstable_lengths[left] = max(unstable_lengths[left], suffix_length + len(left))
    return max(unstable_lengths.values(), default=1)


class StreamEncoder:
    """Incremental encoder from text chunks to token ids. The output is independent of chunk boundaries.

    Between calls it buffers a few characters and at most twice the lookahead in bytes. It also keeps a
    bounded cache of the tokens of short pieces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        self._special_margin = len(specials[0]) if specials else 0
        self._known = _PieceCache(vocabulary)
        self._held_text, self._open_bytes = "", b""

    @property
    def pending(self) -> int:
        """The number of buffered characters and bytes not yet emitted."""
        return len(self._held_text) + len(self._open_bytes)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a complete text."""
        starts = range(0, len(text), _CHUNK_SIZE) or [0]
        return np.concatenate(
            [
                self.feed(text[pos : pos + _CHUNK_SIZE], final=pos == starts[-1])
                for pos in starts
            ]
        )

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume ``chunk`` and return the newly stable token ids. ``final`` flushes and resets the buffers."""
        *segments, tail = self._specials.split(self._held_text + chunk)
        while (
            not final and segments and len(segments[-1] + tail) < self._special_margin
        ):
            # This match could still be the prefix of a longer special token.
            tail = segments.pop(-2) + segments.pop() + tail
        packed = []
        for text, special in batched(segments, 2):
            packed += self._close(_pretokenize(text)), _pack(
                [self._vocabulary.specials[special]]
            )
        self._held_text = ""
        packed.append(
            self._close(_pretokenize(tail)) if final else self._read_open_end(tail)
        )
        return np.frombuffer(b"".join(packed), np.int32)

    def _read_open_end(self, text: str) -> bytes:
        """Emit only stable tokens, as more input may extend the last piece or complete ``'re`` or a special token."""
        cutoff = max(len(text) - self._special_margin, 0)
        pieces = _pretokenize(text[:cutoff])
        last_piece = pieces.pop() if pieces else ""
        if len(last_piece) == 1 and pieces[-1:] == ["'"]:
            last_piece = pieces.pop() + last_piece
        packed = self._close(pieces)
        if len(last_piece) > 3:
            # Buffering two characters is enough for the pattern to resume matching the same run.
            packed += self._advance(last_piece[:-2].encode())
            last_piece = last_piece[-2:]
        self._held_text = last_piece + text[cutoff:]
        return packed

    def _close(self, pieces: list[str]) -> bytes:
        """Encode complete ``pieces``, prepending any buffered bytes to the first one."""
        packed = b""
        if self._open_bytes and pieces:
            packed = _pack_piece(
                self._vocabulary, self._open_bytes + pieces.pop(0).encode()
            )
            self._open_bytes = b""
        return packed + b"".join(map(self._known.__getitem__, pieces))

    def _advance(self, data: bytes) -> bytes:
        stable_ids, self._open_bytes = _encode_stable_prefix(
            self._vocabulary, self._open_bytes + data
        )
        return _pack(stable_ids)


class StreamDecoder:
    """Incremental decoder from chunks of token ids to text. Incomplete UTF-8 sequences are buffered.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._size = max(vocabulary.tokens) + 1
        self._bytes = np.array(
            [vocabulary.tokens.get(token_id, b"") for token_id in range(self._size)],
            object,
        )
        self._unfinished = b""

    def decode(self, ids: np.ndarray) -> str:
        """Return the text of a complete token sequence."""
        starts = range(0, len(ids), _CHUNK_SIZE)
        return "".join(
            self.feed(ids[pos : pos + _CHUNK_SIZE], final=pos == starts[-1])
            for pos in starts
        )

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume ``ids`` and return the newly completed characters. ``final`` flushes and resets the buffer."""
        data = self._unfinished + b"".join(
            self._bytes[ids[(ids >= 0) & (ids < self._size)]].tolist()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the token ids of each full text, without a shuffle.

    Null or empty text produces no tokens. Special-token strings are encoded as those tokens, but none
    are inserted automatically. Rows are processed independently, so duplicates are preserved.
    """
    encoder = StreamEncoder(vocabulary)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array]:
        return (
            to_list_array([encoder.encode(text.as_py()) for text in texts], np.int32),
        )

    return with_arrow_columns(
        docs, encode_batch, f"`{ids_col}` array<int>", text_or_empty(text_col)
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from each row's token ids.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped.
    """
    decoder = StreamDecoder(vocabulary)

    def decode_batch(id_lists: pa.ListArray) -> tuple[list[str]]:
        return (
            [
                (
                    decoder.decode(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in id_lists
            ],
        )

    return with_arrow_columns(docs, decode_batch, f"`{text_col}` string", ids_col)


def encode_with_digests(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Encode like ``encode``, decode in the same Python worker, and add digests to verify both steps.

    Adds ``token_ids``, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (over the decoded text as UTF-8). Existing columns with these names are replaced.
    """
    encoder = StreamEncoder(vocabulary)
    decoder = StreamDecoder(vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple:
        encoded = [encoder.encode(text.as_py()) for text in texts]
        return (
            to_list_array(encoded, np.int32),
            [len(ids) for ids in encoded],
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encoded],
            [
                hashlib.sha256(decoder.decode(ids).encode()).hexdigest()
                for ids in encoded
            ],
        )

    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return with_arrow_columns(docs, round_trip_batch, schema, text_or_empty(text_col))


class _PieceCache(dict):
    """Cache of packed token ids by piece. Only short pieces are stored, and the cache is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _CACHED_PIECE_CHARS:
            return _pack_piece(self._vocabulary, piece.encode())
        if len(self) >= _CACHED_PIECES:
            self.clear()
        packed = self[piece] = _pack(self._vocabulary.merge(piece.encode()))
        return packed


def _pretokenize(text: str) -> list[str]:
    # Avoid the default of releasing and reacquiring the GIL for every match.
    return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)


def _encode_stable_prefix(
    vocabulary: Vocabulary, data: bytes
) -> tuple[list[int], bytes]:
    """Encode the start of a piece with a sliding window. Return the stable token ids and the remaining bytes."""
    stable_ids = []
    pos = 0
    window_size = 2 * vocabulary.lookahead
    while len(data) - pos > window_size:
        start = pos
        for token_id in vocabulary.merge(data[start : start + window_size]):
            end = pos + len(vocabulary.tokens[token_id])
            if end + vocabulary.lookahead > start + window_size:
                break
            stable_ids.append(token_id)
            pos = end
        # The window only needs to grow for a token longer than the lookahead.
        window_size = 2 * (window_size if pos == start else vocabulary.lookahead)
    return stable_ids, data[pos:]


def _pack_piece(vocabulary: Vocabulary, data: bytes) -> bytes:
    stable_ids, tail = _encode_stable_prefix(vocabulary, data)
    return _pack(stable_ids + vocabulary.merge(tail))


def _pack(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in tokenizer files (U+0100 onward) back to non-printing Latin-1 bytes."""
    non_printing = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(non_printing, 0x100))
