"""Packing of tokenised texts into training sequences.

A sequence has several limits at once: its tokens, the number of texts it
mixes, and the tokens that bear loss (answers do, prompts don't).  That makes
packing a vector bin packing problem.  Sequences are filled one at a time with
the dot-product heuristic: of the pieces that still fit, take the one whose
demands point most in the direction of the room that is left.  When nothing
fits whole, one piece is cut to close the gap.

Each Spark task packs the rows of its own partition and keeps a bounded pool
of open pieces, so nothing is shuffled and memory doesn't grow with the table.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A byte-level BPE vocabulary: a line per token with its bytes in base 64 and its id.
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: How this vocabulary cuts a text into words before merging bytes.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Strings that this vocabulary has an id of their own for.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Sequence numbers of one task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 33


#: Sequences handed to Spark at a time: few enough for memory, as each frame has its cost.
SEQUENCES_PER_FRAME = 1000


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encoder(ranks: bytes, special: dict[str, int] | None = None, pattern: str = PATTERN) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian 32-bit bytes."""
    import tiktoken

    lines = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=merges, special_tokens=special or {})
    return lambda text: np.fromiter(encoding.encode(text, allowed_special="all"), "<u4").tobytes()


class Piece:
    """Tokens ``start`` onwards of one text; those before ``loss_from`` bear no loss."""

    __slots__ = ("key", "start", "ids", "loss_from", "of")

    def __init__(self, key, start: int, ids: bytes, loss_from: int, of: int):
        self.key, self.start, self.ids, self.loss_from, self.of = key, start, ids, loss_from, of

    def __len__(self) -> int:
        return len(self.ids) // 4

    def demand(self) -> tuple[int, int, int]:
        """Tokens, texts and loss-bearing tokens."""
        return len(self), 1, self.loss(len(self))

    def loss(self, n: int) -> int:
        """Loss-bearing tokens among the first ``n``."""
        return max(0, n - max(0, self.loss_from - self.start))

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest prefix within both limits."""
        return min(len(self), tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, n: int) -> tuple[Piece, Piece]:
        rest = Piece(self.key, self.start + n, self.ids[4 * n :], self.loss_from, self.of)
        return Piece(self.key, self.start, self.ids[: 4 * n], self.loss_from, self.of), rest


def fill_sequences(pool: list[Piece], limits: tuple[int, int, int], last: bool) -> Iterator[list[Piece]]:
    """Full sequences made from ``pool``, which keeps what is left over.

    With ``last`` the pool is emptied and the final sequence may be short.
    """
    most_tokens, most_texts, most_loss = limits
    tokens, _, loss = (np.array(x, float) for x in zip(*[p.demand() for p in pool], strict=True))
    left = tokens.sum()
    while left and (last or left >= most_tokens):
        room, texts, loss_room, chosen = most_tokens, most_texts, most_loss, []
        while texts and room:
            # the number of texts is one for each piece, so it doesn't tell them apart
            value = tokens * (room / most_tokens**2) + loss * (loss_room / most_loss**2)
            best = int(np.where((tokens <= room) & (loss <= loss_room), value, -1.0).argmax())
            piece = pool[best]
            if tokens[best] > room or loss[best] > loss_room:  # nothing fits whole
                best = int(np.where(tokens < np.inf, tokens, -1.0).argmax())
                piece = pool[best]
                n = piece.fitting(room, loss_room) if tokens[best] < np.inf else 0
                if n:
                    piece, pool[best] = piece.cut(n)
                    tokens[best], _, loss[best] = pool[best].demand()
                    chosen.append(piece)
                break
            chosen.append(piece)
            tokens[best] = np.inf  # taken
            room, texts, loss_room = room - len(piece), texts - 1, loss_room - int(loss[best])
        left -= sum(map(len, chosen))
        yield chosen
    pool[:] = [pool[i] for i in np.flatnonzero(tokens < np.inf)]


def without_padding(pieces: list[Piece], max_tokens: int) -> Iterator[list[Piece]]:
    """A sequence shorter than ``max_tokens``, cut so that each part's length is a power of two."""
    left = sum(map(len, pieces))
    pieces = pieces[::-1]
    while left:
        room = max_tokens if left >= max_tokens else 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = pieces.pop()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            part.append(piece)
            room -= len(piece)
        yield part


def pack_texts(
    texts: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    ranks: bytes | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_texts: int = 512,
    max_loss_tokens: int | None = None,
    pool_size: int = 2048,
    special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Pack every text into sequences of at most ``max_tokens`` tokens.

    A text's tokens are those of its prompt, if ``prompt_col`` names one, then
    of the text, then ``end_id``.  Prompt tokens bear no loss.  Returns one row
    per piece: the id, ``start`` (tokens of the text before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``loss_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its
    sequence).  Each token is in exactly one piece.  Sequences are full, or
    have a power of two as their length, so none needs padding.

    ``ranks`` is the content of a vocabulary file.  Strings in
    ``special_tokens`` get the id given there; without it they are text.  Null and empty
    texts have the end token alone.  Repeated rows are packed as often as they
    occur.  Other columns are ignored; an empty table gives no rows.
    """
    limits = (max_tokens, max_texts, max_loss_tokens or max_tokens)
    if min(limits) < 1:
        raise ValueError(f"limits must be positive: {limits}")
    spec = texts.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]

    def rows(sequences: Iterable[list[Piece]], number: int) -> tuple[pd.DataFrame, int]:
        out = []
        for sequence in sequences:
            at = 0
            for p in sequence:
                out.append((p.key, p.start, len(p), p.ids, p.of, p.loss(len(p)), number, at))
                at += len(p)
            number += 1
        return pd.DataFrame(out, columns=names), number

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pool = encoder(spec.value, special_tokens), []
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def sequences(last: bool) -> Iterator[list[Piece]]:
            for sequence in fill_sequences(pool, limits, last):
                whole = sum(map(len, sequence)) == max_tokens
                yield from [sequence] if whole else without_padding(sequence, max_tokens)

        full: list[list[Piece]] = []
        for batch in batches:
            for key, prompt, text in zip(batch["key"], batch["prompt"], batch["text"], strict=True):
                before = encode(prompt)
                ids = before + encode(text) + end
                rest = Piece(key, 0, ids, len(before) // 4, len(ids) // 4)
                while len(rest) > max_tokens:
                    head, rest = rest.cut(rest.fitting(max_tokens, limits[2]))
                    full += without_padding([head], max_tokens)
                pool.append(rest)
                if len(pool) >= pool_size:
                    full += sequences(last=False)
                if len(full) >= SEQUENCES_PER_FRAME:
                    made, number = rows(full, number)
                    full = []
                    yield made
        made, number = rows(full, number)
        yield made
        while pool:
            made, number = rows(sequences(last=True), number)
            yield made

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")
    kind = texts.schema[id_col].dataType.simpleString()
    packed = texts.select(
        F.col(id_col).alias("key"), text(prompt_col).alias("prompt"), text(text_col).alias("text")
    ).mapInPandas(
        pack,
        f"key {kind}, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
        "sequence_id long, offset long",
    )
    return packed.withColumnRenamed("key", id_col)
