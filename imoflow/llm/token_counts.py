"""Token counts by a finite-state transducer compiled from a subword vocabulary.

Merging the best-ranked neighbours again and again gives every prefix of a text one last token. Which
token that is depends only on the last tokens at the few places where a longer token may have begun, so
these places make a finite state, and each transition carries the change in the number of tokens.
States and transitions are built when first met.

Texts are cut where the transducer returns to its start state whatever came before: at the first of some
spaces, and around characters that never join others. The state map of such a chunk is a constant with a
count, so maps compose by adding counts, and one prefix sum over the chunks of a batch counts all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.llm.words import slices, span_hashes, text_bytes

SPACE = "▁"
# Chunks and states remembered by one worker; when full, they are built anew.
MOST_CHUNKS, MOST_STATES = 2_000_000, 300_000
_NEVER = 1 << 60


class State(dict):
    """Transitions by character. ``open``: (text since a place where a token may have begun, last token
    before it, tokens up to there less tokens up to here)."""

    __slots__ = ("open",)


class TokenCounter:
    """Counts the tokens of chunks under a vocabulary whose pieces merge in the order of their ranks."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.single = {c for piece in ranks for c in piece}
        self.prefixes = {piece[:i] for piece in ranks for i in range(1, len(piece))}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.clear()

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Read a sentencepiece BPE model; its scores fall with the rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls({model.id_to_piece(i): -round(model.get_score(i)) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))})

    def clear(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", "", 0),))

    def state(self, places: tuple) -> State:
        if places not in self.states:
            self.states[places] = State()
            self.states[places].open = places
        return self.states[places]

    def halves_of(self, piece: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes the piece; None for a character or a piece never made."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self.halves[piece]

    def edge(self, piece: str, side: int) -> list[tuple[str, int]]:
        """What stood at one side of the piece while it was made, earliest first, and the rank that ended it."""
        if (piece, side) not in self.edges:
            chain, until = [], _NEVER
            part = piece
            while part:
                chain.append((part, until))
                until = self.ranks.get(part, 0)
                half = self.halves_of(part) if len(part) > 1 else None
                part = half[side] if half else ""
            self.edges[piece, side] = chain[::-1]
        return self.edges[piece, side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before the merges that make both tokens."""
        if (left, right) not in self.apart:
            a, b, i, j, apart = self.edge(left, 1), self.edge(right, 0), 0, 0, True
            while apart and i < len(a) and j < len(b):
                across = self.ranks.get(a[i][0] + b[j][0], _NEVER)
                # Of equal ranks the leftmost merges first.
                apart = across == _NEVER or across >= a[i][1] or across > b[j][1]
                if a[i][1] <= b[j][1]:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = apart
        return self.apart[left, right]

    def build(self, state: State, char: str) -> tuple[State, int]:
        """The transition for a character not met in this state before."""
        if char not in self.single:
            state[char] = self.start, len(char.encode())
            return state[char]
        for text, before, tokens in state.open:
            token = text + char
            if (len(token) == 1 or token in self.ranks and self.halves_of(token)) and (not before or self.stay_apart(before, token)):
                change = tokens + 1
                break
        places = tuple((text + char, before, n - change) for text, before, n in state.open if text + char in self.prefixes)
        state[char] = self.state((*places, ("", token, 0))), change
        return state[char]

    def count(self, chunk: str) -> int:
        """Tokens of a chunk, from the start state."""
        state, total = self.start, 0
        for char in chunk:
            state, change = state.get(char) or self.build(state, char)
            total += change
        if len(self.states) > MOST_STATES:
            self.clear()
        return total

    def cut_bytes(self) -> np.ndarray:
        """ASCII characters that no longer piece holds: always tokens of their own."""
        joined = {c for piece in self.ranks if len(piece) > 1 for c in piece}
        return np.array([i < 128 and i != 32 and chr(i) not in joined for i in range(256)])


_counters: dict[str, tuple[TokenCounter, np.ndarray, dict[int, int]]] = {}


def _count_texts(texts: pa.Array, model: str) -> np.ndarray:
    if model not in _counters:
        counter = TokenCounter.from_file(model)
        _counters[model] = counter, counter.cut_bytes(), {}
    counter, alone, known = _counters[model]
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), empty), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(len(texts), np.int64)
    spaces, cut = data == 32, np.zeros(len(data) + 1, bool)
    cut[1:-1] = spaces[1:] & ~spaces[:-1] | alone[data[1:]] | alone[data[:-1]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    codes, values = pd.factorize(span_hashes(data, starts, ends, fold=False))
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    if len(known) > MOST_CHUNKS:
        known.clear()
    raw, counts = data.tobytes(), np.empty(len(values), np.int64)
    for i, (value, a, b) in enumerate(zip(values.tolist(), starts[first].tolist(), ends[first].tolist())):
        n = known.get(value)
        if n is None:
            n = known[value] = counter.count(raw[a:b].decode().replace(" ", SPACE))
        counts[i] = n
    total = np.concatenate([[0], np.cumsum(counts[codes])])
    return np.diff(total[np.searchsorted(starts, offsets)])


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text as the sentencepiece BPE model file gives them, without added tokens.

    Returns one row per input row: the id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).
    A NULL text counts as empty and has no tokens; repeated ids and texts keep their rows, a NULL id stays
    NULL, other columns are ignored and an empty table gives no rows. The model must exist on every
    worker. One pass without a shuffle.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, pa.array(_count_texts(batch["text"], model))], ["id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
