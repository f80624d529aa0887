"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

The encoder keeps a priority queue of candidate merges between adjacent symbols and applies the
best-ranked one first, breaking ties by leftmost position. With BPE-dropout (Provilkov, Emelianenko
and Voita, 2020), a hash of the document key, the position and the pair decides whether a merge is
skipped. Each occurrence of a word is sampled independently, yet task retries produce the same ids.

No piece can span two characters that are never adjacent in the vocabulary. Texts are split at those
boundaries into short runs, and all runs in a slice are merged together with vectorized operations.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tarnwatch.errors import InputError
from tarnwatch.functions.values import seeded_hash
from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    UINT64_MASK,
    to_list_array,
    mix64,
    prefix_sums,
    expand_ranges,
)
from tarnwatch.llm.texts import map_texts
from tarnwatch.operators.columns import select_columns

DROPOUT = 0.1

# Longer texts are encoded in chunks of about this size, split at run boundaries.
PORTION_BYTES = 2**19
_LOOK_AHEAD_BYTES = 2**10

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "  Tokenizers differ on ﬁne  naïve\ttexts, ２０ 𝔘nusual and unbelievably long ones. "

# Bucket boundaries for batching runs by length. Longer runs are processed individually.
_RUN_LENGTHS = (1, 4, 7, 11, 16, 28, 60)

# A queue entry is packed as: merge rank * _NUM_POSITIONS + position in the run.
_NUM_POSITIONS = 64
_NO_RANK = 2**24
_NO_ENTRY = _NO_RANK * _NUM_POSITIONS
_TOMBSTONE = -1


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, path: str):
        try:
            processor = SentencePieceProcessor(model_file=path)
        except (OSError, RuntimeError) as error:
            raise InputError(f"{path} is not a SentencePiece model.") from error
        self._size = processor.get_piece_size()
        self._unknown = processor.unk_id()
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(self._size)
            if not any(check(i) for check in reserved_checks)
        }
        self._read_symbols(processor, ids)
        self._read_merges(processor, ids)
        if self.encode([_PROBE_TEXT.encode()]).to_pylist() != [
            processor.encode(_PROBE_TEXT)
        ] or (self._unknown in self._byte_ids):
            raise InputError(f"{path} is not a lossless BPE model with byte fallback.")

    def _read_symbols(
        self, processor: SentencePieceProcessor, ids: dict[str, int]
    ) -> None:
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {i: piece.encode() for piece, i in ids.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._byte_ids = np.array(byte_ids, np.int32)
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(self._size)])
        self._lengths = np.ones(self._size, np.int64)
        self._lengths[list(ids.values())] = [len(piece) for piece in ids]
        codepoint_to_id = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self._character_ids = np.full(max(codepoint_to_id) + 2, self._unknown, np.int32)
        self._character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

    def _read_merges(
        self, processor: SentencePieceProcessor, ids: dict[str, int]
    ) -> None:
        """Build the merge table, with unranked entries for other characters adjacent in a piece."""
        scores = [-processor.get_score(i) for i in range(self._size)]
        ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        ranks[self._unknown] = _NO_RANK
        merges = {pair: self._unknown for piece in ids for pair in pairwise(piece)}
        merges |= {
            (p[:split], p[split:]): i
            for p, i in ids.items()
            for split in range(1, len(p))
        }
        merges_by_code = {
            ids[left] * self._size + ids[right]: merged_id
            for (left, right), merged_id in merges.items()
            if left in ids and right in ids
        }
        self._pairs = pd.Index(list(merges_by_code))
        # The extra last entry is a sentinel for pairs missing from the table (index -1).
        self._results = np.array([*merges_by_code.values(), self._unknown], np.int32)
        self._ranks = ranks[self._results]

    def encode(
        self,
        texts: Sequence[bytes],
        keys: np.ndarray | None = None,
        dropout: float = 0.0,
    ) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids. Each text's 64-bit key seeds its merge dropout."""
        prefixed_texts = [b" " + text if text else text for text in texts]
        keys = np.zeros(len(texts), np.uint64) if keys is None else keys.view(np.uint64)
        if all(len(text) <= PORTION_BYTES for text in prefixed_texts):
            return self._encode_at_once(prefixed_texts, keys, dropout)
        ids = []
        token_counts = np.zeros(len(texts), np.int64)
        for text_idx, (text, key) in enumerate(zip(prefixed_texts, keys.tolist())):
            for chunk in self._portions(text):
                encoded = self._encode_at_once(
                    [chunk], np.array([key], np.uint64), dropout
                )
                ids.append(encoded.flatten())
                token_counts[text_idx] += len(ids[-1])
                # Advance the key, since a run's key depends on its offset in the full text.
                key = key + len(chunk.decode()) * GOLDEN_GAMMA & UINT64_MASK
        return to_list_array(prefix_sums(token_counts), pa.concat_arrays(ids))

    def _portions(self, text: bytes) -> Iterator[bytes]:
        """Yield chunks of text, each ending at the first run boundary past :data:`PORTION_BYTES`."""
        start, offset = 0, PORTION_BYTES
        while offset < len(text):
            while text[offset] & 0xC0 == 0x80:
                offset -= 1
            lookahead = text[offset : offset + _LOOK_AHEAD_BYTES].decode(
                errors="ignore"
            )
            symbols = self._symbols(lookahead)
            boundaries = np.flatnonzero(self._look_up(symbols[:-1], symbols[1:]) < 0)
            if len(boundaries):
                end = offset + len(lookahead[: boundaries[0] + 1].encode())
                yield text[start:end]
                start, offset = end, end + PORTION_BYTES
            else:
                offset += _LOOK_AHEAD_BYTES
        yield text[start:]

    def _symbols(self, text: str) -> np.ndarray:
        return self._character_ids.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )

    def _encode_at_once(
        self, prefixed_texts: Sequence[bytes], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        joined = b"".join(prefixed_texts)
        data = np.frombuffer(joined, np.uint8)
        is_first_byte = data & 0xC0 != 0x80
        byte_offsets = prefix_sums(
            np.array([len(text) for text in prefixed_texts], int)
        )
        char_offsets = prefix_sums(is_first_byte)

        symbols = self._symbols(joined.decode())
        self._merge(symbols, char_offsets[byte_offsets], keys, dropout)

        symbol_per_byte = symbols[char_offsets[1:] - 1]
        ids = np.where(is_first_byte, symbol_per_byte, _TOMBSTONE)
        fallback_idx = np.flatnonzero(symbol_per_byte == self._unknown)
        ids[fallback_idx] = self._byte_ids[data[fallback_idx]]
        token_idx = np.flatnonzero(ids != _TOMBSTONE)
        return to_list_array(np.searchsorted(token_idx, byte_offsets), ids[token_idx])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 text. A null list decodes to null."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._unknown
        )
        offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        prefixed_texts = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(flat_ids)), b""
        )
        texts = [text.removeprefix(b" ") for text in prefixed_texts.to_pylist()]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.binary()), None)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self._size + right)

    def _merge(
        self, symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        """Apply all merges in place, storing each piece at the position of its first character."""
        pairs = np.append(self._look_up(symbols[:-1], symbols[1:]), -1)
        pairs[bounds - 1] = -1
        ends = np.flatnonzero(pairs[: len(symbols)] < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        text_idx = np.repeat(
            np.arange(len(keys)), np.diff(np.searchsorted(starts, bounds))
        )
        run_keys = mix64(
            keys[text_idx] + (starts - bounds[text_idx]).view(np.uint64) * GOLDEN_GAMMA
        )

        for bucket_start, bucket_end in pairwise(_RUN_LENGTHS):
            runs = np.flatnonzero((lengths > bucket_start) & (lengths <= bucket_end))
            column, pos = expand_ranges(lengths[runs])
            symbol_idx = starts[runs][column] + pos
            grid_idx = (pos + 1) * len(runs) + column
            # Each run is one grid column, padded at both ends with sentinels that never merge.
            grid = np.full((bucket_end + 2) * len(runs), self._unknown, np.int32)
            candidates = np.full(len(grid), -1, np.int32)
            grid[grid_idx], candidates[grid_idx] = (
                symbols[symbol_idx],
                pairs[symbol_idx],
            )
            self._merge_together(
                grid, candidates, bucket_end + 2, run_keys[runs], dropout
            )
            symbols[symbol_idx] = grid[grid_idx]
        for run in np.flatnonzero(lengths > _RUN_LENGTHS[-1]):
            span = slice(starts[run], ends[run])
            symbols[span] = self._merge_alone(
                symbols[span].tolist(), int(run_keys[run]), dropout
            )

    def _merge_together(
        self,
        grid: np.ndarray,
        pairs: np.ndarray,
        height: int,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge a batch of runs, popping each column's best candidate per step until none remain."""
        width = len(keys)
        positions = np.repeat(np.arange(height, dtype=np.int32), width)
        queue = self._ranks[pairs] * _NUM_POSITIONS + positions
        prev_idx = np.arange(-width, len(grid) - width)
        while True:
            best = queue.reshape(height, width).min(axis=0)
            if not len(column := np.flatnonzero(best < _NO_ENTRY)):
                return
            pos = (best[column] & (_NUM_POSITIONS - 1)).astype(np.int64)
            idx = pos * width + column
            queue[idx] = _NO_ENTRY
            pair = pairs[idx]
            hash_inputs = pos.view(np.uint64), pair.astype(np.uint64)
            is_applied = ~_is_merge_dropped(keys[column], *hash_inputs, dropout)
            idx, piece = idx[is_applied], self._results[pair[is_applied]]

            right, next_idx = (
                idx + self._lengths[symbol] * width for symbol in (grid[idx], piece)
            )
            grid[idx], grid[right], queue[right], prev_idx[next_idx] = (
                piece,
                _TOMBSTONE,
                _NO_ENTRY,
                idx,
            )
            left = np.concatenate([prev_idx[idx], idx])
            pairs[left] = pair = self._look_up(
                grid[left], np.concatenate([piece, grid[next_idx]])
            )
            queue[left] = self._ranks[pair] * _NUM_POSITIONS + positions[left]

    def _merge_alone(self, run: list[int], key: int, dropout: float) -> list[int]:
        """Merge a single run of any length, using a heap as the priority queue."""
        symbols = [self._unknown, *run, self._unknown]
        prev_idx = list(range(-1, len(run) + 1))
        next_idx = list(range(1, len(run) + 3))
        queue = []

        def push_candidate(place: int) -> None:
            symbol_pair = symbols[place], symbols[next_idx[place]]
            if (code := symbol_pair[0] * self._size + symbol_pair[1]) in self._pairs:
                pair = self._pairs.get_loc(code)
                if (rank := self._ranks.item(pair)) < _NO_RANK:
                    heapq.heappush(queue, (rank, place, pair, symbol_pair))

        for pos in range(1, len(run)):
            push_candidate(pos)
        while queue:
            _, pos, pair, symbol_pair = heapq.heappop(queue)
            right = next_idx[pos]
            if (symbols[pos], symbols[right]) != symbol_pair or _is_merge_dropped(
                key, pos, pair, dropout
            ):
                continue
            symbols[pos], symbols[right] = self._results.item(pair), _TOMBSTONE
            next_idx[pos] = next_idx[right]
            prev_idx[next_idx[right]] = pos
            push_candidate(prev_idx[pos])
            push_candidate(pos)
        return symbols[1:-1]


def _is_merge_dropped(
    key: np.ndarray | int,
    place: np.ndarray | int,
    pair: np.ndarray | int,
    dropout: float,
) -> np.ndarray | bool:
    """Return whether the keyed hash drops a candidate merge. Accepts scalars or arrays."""
    return mix64(key + (place << 32 | pair) & UINT64_MASK) >> 32 < round(
        dropout * 2**32
    )


def encode_documents(
    docs: DataFrame, model_path: str, *, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, skipping each candidate merge with probability ``dropout``.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for each row. ``round_trip`` is true
    if the ids decode to the original text, which fails only for invalid UTF-8. Without dropout the
    ids match the sentencepiece library, except that a literal ▁ is preserved as byte tokens.

    The ids depend only on ``seed``, ``doc_id`` and ``text``, so duplicate rows get the same ids; use
    a different seed for each epoch. Null or empty text yields no ids, a null ``doc_id`` is passed
    through, other columns are ignored, and empty input returns no rows. Very long texts are encoded
    in chunks with identical results, but a single run (e.g. one repeated character) is never split.
    """
    if not 0 <= dropout <= 1:
        raise InputError("The dropout must lie between 0 and 1.")
    model = PieceModel(model_path)

    def encode_batch(texts: Sequence[bytes], keys: pa.Array) -> list[pa.Array]:
        valid_texts = [text.decode(errors="replace").encode() for text in texts]
        ids = model.encode(valid_texts, keys.to_numpy(), dropout)
        is_lossless = pc.equal(model.decode(ids), pa.array(texts, pa.binary()))
        return [ids, ids.value_lengths().cast(pa.int64()), is_lossless]

    key = seeded_hash(["doc_id", "string(text)"], seed, "merge dropout")
    keyed_df = select_columns(docs, "doc_id", "text", key=key)
    output_schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(keyed_df, encode_batch, output_schema, "key").drop("key")


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode a column of token ids to text. Null input returns null.

    Control ids produce no output, and null or unknown ids decode to the model's unknown-token
    marker. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel(model_path)

    @arrow_udf("binary")
    def decode_pieces(column: pa.Array) -> pa.Array:
        return model.decode(column)

    return make_valid_utf8(decode_pieces(ids).cast("string"))
