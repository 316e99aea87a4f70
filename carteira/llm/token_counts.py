"""Token counts by finite-state machines compiled from a tokenizer's merge rules.

A byte-pair tokenizer cuts a text into words and merges the bytes of each word.
Both steps become deterministic transducers whose transitions say what they emit:

* ``WordCutter`` reads kinds of characters and emits the starts of words.  A text
  is cut into chunks, and for every chunk the map from each state before it to the
  state after it is made at the same time.  The maps compose by a prefix scan,
  which tells the state that each chunk starts in.
* ``MergeTransducer`` reads the bytes of a word and emits how many tokens each adds
  to the word so far, which is negative where a byte joins tokens.  Its states are
  compiled when a text first needs them, and then kept.  All words take their
  steps side by side.

No token is ever made, only counted.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"

#: What a character is to the word cutter.  GAP is white space before more of it or the end of the text,
#: SPACE and BREAK are a space and other white space before something else, SHORT and LONG are apostrophes
#: that one or two letters follow as in "it's" and "we're".
LETTER, NUMBER, OTHER, SHORT, LONG, GAP, SPACE, BREAK, END = range(9)
#: What the word cutter has just read: the end of a word, or part of one that may go on.
DONE, LETTERS, NUMBERS, OTHERS, GAPS, LEADING_SPACE, ONE_LEFT, TWO_LEFT = range(8)

#: Characters of a chunk, and about how many of them are worked on together.
CHUNK = 64
AT_A_TIME = 1 << 19

#: States that the merge transducer keeps before it starts anew.
MOST_STATES = 200_000


class WordCutter:
    """Finds where the words of texts start, given the kind of every character."""

    def __init__(self, kinds: np.ndarray):
        self.kinds = kinds
        self.next = np.zeros((9, 8), np.uint8)
        self.starts = np.ones((9, 8), bool)
        same = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS}
        alone = {**same, SHORT: ONE_LEFT, LONG: TWO_LEFT, GAP: GAPS, SPACE: LEADING_SPACE, BREAK: DONE, END: DONE}
        for symbol, state in alone.items():
            self.next[symbol] = state
        for symbol, state in same.items():
            self.next[symbol, [state, LEADING_SPACE]] = state
            self.starts[symbol, [state, LEADING_SPACE]] = False
        self.starts[GAP, GAPS] = self.starts[END] = False
        self.next[LETTER, [TWO_LEFT, ONE_LEFT]] = ONE_LEFT, DONE
        self.starts[LETTER, [TWO_LEFT, ONE_LEFT]] = False

    def symbols(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kind of each character; ``ends`` are the line breaks put after the texts."""
        found = self.kinds[codes]
        white = found == GAP
        before_more = np.flatnonzero(white[:-1] & ~white[1:])
        found[before_more] = np.where(codes[before_more] == 32, SPACE, BREAK)
        at = np.flatnonzero(codes[:-2] == ord("'")) if len(codes) > 2 else np.empty(0, np.int64)
        one, two = codes[at + 1], codes[at + 2]
        found[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = np.isin(one * 128 + np.minimum(two, 127), [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
        found[at[(one < 128) & pairs]] = LONG
        found[ends] = END
        return found

    def word_starts(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a word starts at each character."""
        symbols = np.full(-(-len(codes) // CHUNK) * CHUNK, END, np.uint8)
        symbols[: len(codes)] = self.symbols(codes, ends)
        columns = np.ascontiguousarray(symbols.reshape(-1, CHUNK).T) * np.uint8(8)
        after, starts = self.next.ravel(), self.starts.ravel()
        maps = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
        for column in columns:
            maps = after[column[:, None] + maps]
        step = 1
        while step < len(maps):
            maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
            step *= 2
        state = np.append(np.uint8(DONE), maps[:-1, DONE])
        found = np.empty((CHUNK, len(maps)), bool)
        for i, column in enumerate(columns):
            at = column + state
            found[i], state = starts[at], after[at]
        return found.T.ravel()[: len(codes)]


class MergeTransducer:
    """Counts the tokens that merge rules, in their order, make of the bytes of a word.

    The last token of a word so far follows from the last tokens before it: it is the
    one that ends here and stays apart from the token on its left.  So a state holds,
    for each place where a token may still be open, the node of the tokens' trie
    reached from there, the token on its left, and how many tokens lie since.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        numbers = {bytes([b]): b for b in range(256)}
        self.parts = [(b, b) for b in range(256)]
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = numbers[left], numbers[right]
            numbers[left + right] = len(self.parts)
            self.ranks[pair] = rank
            self.parts.append(pair)
        self.children: dict[int, int] = {}
        self.token_at, self.inner = [-1], [False]
        for token, number in numbers.items():
            node = 0
            for byte in token:
                if (after := self.children.get(node << 8 | byte)) is None:
                    after = self.children[node << 8 | byte] = len(self.token_at)
                    self.inner[node] = True
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = after
            self.token_at[node] = number
        self.apart: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the one in which words start."""
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, int] = {}
        self.keys, self.values = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int32)

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens side by side.

        Undoes the merges of both, latest first, and looks at every pair of parts
        that met at the border: it merges if its rule comes before theirs.  Of two
        equal pairs the left one merges first.
        """
        left_until = right_until = never = len(self.parts)
        while True:
            rank = self.ranks.get((left, right), never)
            if rank < left_until and rank <= right_until and rank < never:
                return False
            if left >= 256 and left > right:
                left_until, left = left - 256, self.parts[left][1]
            elif right >= 256:
                right_until, right = right - 256, self.parts[right][0]
            else:
                return True

    def compile(self, key: int) -> int:
        """The transition for ``key``, a state and a byte: the next state and the tokens added."""
        live, last, added = [], -1, 0
        for node, left, since in self.states[key >> 8]:
            if (node := self.children.get(node << 8 | key & 255)) is None:
                continue
            token = self.token_at[node]
            if token >= 0 and last < 0:
                pair = left << 20 | token
                if left >= 0 and pair not in self.apart:
                    self.apart[pair] = self.stays_apart(left, token)
                if left < 0 or self.apart[pair]:
                    last, added = token, since + 1
            if self.inner[node]:
                live.append((node, left, since))
        after = self.number((*((node, left, since - added) for node, left, since in live), (0, last, 0)))
        step = self.steps[key] = after << 8 | added + 128
        return step

    def number(self, state: tuple) -> int:
        """The number of a state, which is kept from now on."""
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        return found

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Where the table of steps holds each key, or would."""
        mask = len(self.keys) - 1
        at = (keys * 0x9E3779B97F4A7C1 >> 20) & mask
        away = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(away):
            at[away] = at[away] + 1 & mask
            held = self.keys[at[away]]
            away = away[(held != keys[away]) & (held >= 0)]
        return at

    def keep(self, keys: list[int]) -> None:
        """Put compiled steps into the table, which stays at most half full."""
        if 2 * len(self.steps) > len(self.keys):
            size = 4 * len(self.keys)
            self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size, np.int32)
            keys = list(self.steps)
        left = np.array(keys, np.int64)
        while len(left):
            at = self.place(left)
            self.keys[at] = left  # of keys that want one place the last one gets it
            won = self.keys[at] == left
            self.values[at[won]] = [self.steps[k] for k in left[won].tolist()]
            left = left[~won]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of tokens of each word, given where it starts in ``data`` and its bytes."""
        if len(self.states) > MOST_STATES:
            self.forget()
        order = np.argsort(-np.minimum(lengths, 1 << 15).astype(np.int16), kind="stable")
        starts, lengths = starts[order], lengths[order]
        going = len(starts) - np.cumsum(np.bincount(np.minimum(lengths, CHUNK + 1), minlength=CHUNK + 2))
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for depth in range(CHUNK):
            if not (n := going[depth]):
                break
            keys = state[:n] << 8 | data[starts[:n] + depth]
            at = self.place(keys)
            missing = self.keys[at] < 0
            if missing.any():
                new = np.unique(keys[missing]).tolist()
                for key in new:
                    self.compile(key)
                self.keep(new)
                at = self.place(keys)
            step = self.values[at]
            total[:n] += (step & 255) - 128
            state[:n] = step >> 8
        for i, reached in enumerate([self.states[s] for s in state[: going[CHUNK]]]):  # the few long words
            total[i] += self.count_rest(data[starts[i] + CHUNK : starts[i] + lengths[i]].tobytes(), reached)
        found = np.empty_like(total)
        found[order] = total
        return found

    def count_rest(self, data: bytes, reached: tuple) -> int:
        """Tokens that ``data`` adds to a word that has come to the state ``reached``."""
        total, state = 0, self.number(reached)
        for byte in data:
            if (step := self.steps.get(state << 8 | byte)) is None:
                if len(self.states) > MOST_STATES:
                    reached = self.states[state]
                    self.forget()
                    state = self.number(reached)
                step = self.compile(state << 8 | byte)
            total += (step & 255) - 128
            state = step >> 8
        return total


class TokenCounter:
    """Counts the tokens of texts; what it has compiled stays for the next ones."""

    def __init__(self, cutter: WordCutter, merges: MergeTransducer, special: list[str]):
        self.cutter, self.merges = cutter, merges
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """(number of the text, part) without special strings.  Long texts are cut where a word starts."""
        alone = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
        for i, text in enumerate(texts):
            for part in self.special.split(text):
                at = 0
                while len(part) - at > 2 * AT_A_TIME and (cut := alone.search(part, at + AT_A_TIME)):
                    yield i, part[at : cut.start()]
                    at = cut.start()
                yield i, part[at:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.array([len(self.special.findall(t)) for t in texts], np.int64)
        owners, parts, size = [], [], 0
        for i, part in self.parts(texts):
            owners.append(i)
            parts.append(part)
            size += len(part) + 1
            if size > AT_A_TIME:
                np.add.at(total, owners, self._count(parts))
                owners, parts, size = [], [], 0
        if parts:
            np.add.at(total, owners, self._count(parts))
        return total

    def _count(self, parts: list[str]) -> np.ndarray:
        joined = "\n".join([*parts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        sizes = np.ones(len(codes), np.int64)
        for least in (0x80, 0x800, 0x10000):
            sizes += codes >= least
        places = np.cumsum(sizes) - sizes
        marks = self.cutter.word_starts(codes, ends)
        marks[ends] = True  # words end where the next one starts or the text ends
        marks = np.flatnonzero(marks)
        words = np.flatnonzero(~np.isin(marks, ends, assume_unique=True))
        starts, stops = places[marks[words]], places[marks[words + 1]] if len(words) else words
        counts = self.merges.count(np.frombuffer(joined.encode(), np.uint8), starts, stops - starts)
        upto = np.append(0, np.cumsum(counts))[np.searchsorted(marks[words], ends)]
        return np.diff(upto, prepend=0)


def character_kinds() -> np.ndarray:
    """The kind of every character, white space as GAP, as the tokenizers library's patterns tell them apart."""
    from tokenizers import Regex, pre_tokenizers

    codes = np.array([*range(0xD800), *range(0xE000, 0x40000)])  # beyond, there are no letters, numbers or spaces
    every = "".join(map(chr, codes.tolist()))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", GAP)):
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            kinds[codes[start:end]] = kind
    return kinds


def compile_tokenizer(path: str | None = None) -> TokenCounter:
    """A counter for the byte-level BPE tokenizer in a file of the tokenizers library.

    By default that is TOKENIZER_FILE in the folder TOKENIZER_DIR.  Other kinds of tokenizers are refused.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        spec = json.load(f)
    cut = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or spec["normalizer"]:
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    token = lambda text: bytes(byte[c] for c in text)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = MergeTransducer([(token(a), token(b)) for a, b in pairs])
    return TokenCounter(WordCutter(character_kinds()), merges, [t["content"] for t in spec["added_tokens"]])


def with_token_counts(
    docs: DataFrame, text_col: str = "text", out_col: str = "n_tokens", tokenizer: str | None = None
) -> DataFrame:
    """``docs`` with the number of tokens of every whole text.

    The tokenizer's special strings count as one token each.  Null and empty
    texts have none.  Every row is counted by itself, so repeated rows have equal
    counts and an empty table stays empty; a column named ``out_col`` is replaced.
    ``tokenizer`` is the path of a file on the driver.
    """
    sent = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.count(texts.tolist()), dtype="int64")

    return docs.withColumn(out_col, count(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
