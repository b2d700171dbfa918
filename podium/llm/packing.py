"""Pack token sequences into training windows of several lengths.

Windows have tiers of lengths: the longest, and its halves down to a shortest.
A document fills as many of the longest windows as it can; what is left of it
waits in the tier of the shortest window that holds it. Each tier's own pieces
open its windows, and their gaps are filled from the shorter tiers, the longest
fitting piece first; a last piece is cut to close a gap. Only what a task has
left at its end, less than one longest window, goes into windows of any length.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from string import punctuation
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tokenizers import Tokenizer

from podium.llm.bpe import CACHE, KEPT, byte_symbols

# Tokens that wait for a place at once.
WAITING = 2_000_000
# Rows that a task gathers before it hands them on.
BATCH = 10_000

# Marks that may follow a word's letters; an apostrophe can begin an ending of its own.
MARKS = punctuation.replace("'", "")

# (document, start in it, length, window, offset in it, tier, step group)
Piece = tuple[int, int, int, int, int, int, int]


class Seen(dict):
    """Results by word, worked out when first asked for; starts anew when full."""

    def __init__(self, find: Callable[[bytes], bytes], size: int) -> None:
        self.find, self.size = find, size

    def __missing__(self, word: bytes) -> bytes:
        ids = self.find(word)
        if len(word) <= KEPT:
            if len(self) >= self.size:
                self.clear()
            self[word] = ids
        return ids


class Words:
    """Token ids by a tokenizer file whose words end at white space; words seen lately are looked up."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        self.lower = '"Lowercase"' in tokenizer_json
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Does the file's pattern part letters from the marks behind them, and nothing else in such words?
        steps = (json.loads(tokenizer_json)["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        runs = steps[0].get("pattern", {}).get("Regex", "").split("|")
        self.parts = self.lower and {r"[\p{L}]+", r"[^\s\p{L}\p{N}]+"} <= {r for r in runs if r[0] != "'"} <= {r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"}
        self.seen = Seen(self.word, 2 * CACHE)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def word(self, word: bytes) -> bytes:
        """A word's ids. Letters with marks behind them need no normalizing or matching, which cost more than the merges."""
        text = word.decode()
        letters = text.rstrip(MARKS)
        if not (self.parts and letters.isalpha() and (letters.isascii() or is_plain(letters))):
            return self.whole(text)
        found = self.model.tokenize(letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.symbols))
        if len(letters) < len(text):
            found += self.model.tokenize(text[len(letters) :])
        return array("I", [t.id for t in found]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        # Lower case could turn other text into a special token, and those may touch words.
        if "<" in text and any(s in text or s in text.lower() for s in self.special):
            return self.whole(text)
        words = text.encode().lower() if self.lower else text.encode()
        return b"".join(map(self.seen.__getitem__, words.split()))


def is_plain(letters: str) -> bool:
    """Latin, Greek or Cyrillic letters, on which all Unicode versions agree, that normalizing and lower case leave as they are."""
    return max(letters) < "\u0530" and letters == letters.lower() and is_normalized("NFC", letters)


_WORDS: dict[int, Words] = {}


def words_for(tokenizer_json: str) -> Words:
    """The process's encoder for a tokenizer file's content."""
    key = hash(tokenizer_json)
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = Words(tokenizer_json)
    return _WORDS[key]


class Packer:
    """Places documents' tokens in windows of several tiers; waiting pieces are (length, document, start)."""

    def __init__(self, longest: int, shortest: int, step_tokens: int) -> None:
        self.longest, self.shortest, self.step_tokens = longest, min(shortest, longest), step_tokens
        self.windows = self.groups = self.tokens = 0
        # By tier, ascending: the pieces by length, and their tokens.
        self.waiting: dict[int, list[tuple[int, int, int]]] = {}
        tier = self.shortest
        while tier <= longest:
            self.waiting[tier] = []
            tier *= 2
        self.load = dict.fromkeys(self.waiting, 0)
        self.open: dict[int, tuple[int, int]] = {}  # tier: (step group, windows that it still takes)

    def tier_of(self, length: int) -> int:
        return max(self.shortest, 1 << (length - 1).bit_length())

    def put(self, length: int, document: int, start: int) -> None:
        tier = self.tier_of(length)
        insort(self.waiting[tier], (length, document, start))
        self.load[tier] += length
        self.tokens += length

    def take(self, gap: int, tier: int) -> tuple[int, int, int]:
        """The longest waiting piece of at most ``gap`` tokens from this tier or a shorter one; if none fits, the shortest of all."""
        for own in reversed(self.waiting):
            if own <= tier and (fits := bisect_right(self.waiting[own], (gap, float("inf"), 0))):
                break
        else:
            own, fits = next(t for t, pieces in self.waiting.items() if pieces), 1
        piece = self.waiting[own].pop(fits - 1)
        self.load[own] -= piece[0]
        self.tokens -= piece[0]
        return piece

    def group(self, tier: int) -> int:
        """The step group of the tier's next window. Groups are numbered as they are opened, so tiers take turns by their tokens."""
        number, left = self.open.get(tier, (0, 0))
        if not left:
            number, left = self.groups, max(1, self.step_tokens // tier)
            self.groups += 1
        self.open[tier] = number, left - 1
        return number

    def add(self, document: int, length: int) -> Iterator[Piece]:
        full = length - length % self.longest
        for start in range(0, full, self.longest):
            yield document, start, self.longest, self.windows, 0, self.longest, self.group(self.longest)
            self.windows += 1
        if length > full:
            self.put(length - full, document, full)

    def fill(self, tier: int) -> Iterator[Piece]:
        """One complete window of ``tier`` tokens; at least as many must be waiting."""
        offset, group = 0, self.group(tier)
        while offset < tier:
            gap = tier - offset
            length, document, start = self.take(gap, self.tier_of(tier))
            if length > gap:
                self.put(length - gap, document, start + gap)
                length = gap
            yield document, start, length, self.windows, offset, tier, group
            offset += length
        self.windows += 1

    def drain(self, down_to: int) -> Iterator[Piece]:
        """Complete windows while more than ``down_to`` tokens wait, each of the tier with most tokens that can fill one."""
        while self.tokens >= max(down_to, self.longest):
            below, ready = 0, []
            for tier, load in self.load.items():
                below += load
                if load and below >= tier:
                    ready.append((load, tier))
            yield from self.fill(max(ready)[1])

    def finish(self) -> Iterator[Piece]:
        yield from self.drain(0)
        tier = self.longest
        while self.tokens:
            tier //= 2
            if self.tokens >= tier:
                yield from self.fill(tier)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    longest: int = 2048,
    shortest: int = 256,
    end_id: int = 1,
    step_tokens: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its window.

    Columns: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``tier`` (the window's length, a power of
    two) and ``step_group``. ``end_id`` closes each document, so a null or
    empty text is one token long. All windows are full; only a task's last ones
    are shorter than ``shortest``. Step groups hold windows of one tier and
    ``step_tokens`` tokens, but for each tier's last of a task, so that every
    training step costs the same.

    Each task packs what it reads and moves nothing; window numbers start with
    the task's partition number.
    """
    if any(size & (size - 1) or size < 1 for size in (longest, shortest)):
        raise ValueError("the longest and the shortest window must be powers of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words_for(content.value)
        first = TaskContext.get().partitionId() << 40
        packer, close = Packer(longest, shortest, step_tokens), end_id.to_bytes(4, "little")
        # By document: its id, its ids that have no place yet and where they start, its tokens, and how many have no place yet.
        held: dict[int, tuple] = {}
        rows: list[tuple] = []
        kind = pa.null()

        def place(pieces: Iterator[Piece]) -> None:
            for document, start, length, window, offset, tier, group in pieces:
                name, ids, begin, size, left = held.pop(document)
                crc = zlib.crc32(memoryview(ids)[4 * (start - begin) : 4 * (start - begin + length)])
                rows.append((name, start, length, crc, size, first + window, offset, tier, first + group))
                if left > length:
                    held[document] = name, ids, begin, size, left - length

        def batch() -> pa.RecordBatch:
            columns = [*zip(*rows)] or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names)

        number = 0
        for part in parts:
            kind = part.column(0).type
            for name, text in zip(part.column(0), part.column(1)):
                ids = encoder.encode(text.as_py() or "") + close
                size = len(ids) // 4
                held[number] = name.as_py(), ids, 0, size, size
                place(packer.add(number, size))
                if number in held and held[number][4] < size:  # a long document waits with its last tokens only
                    left = held[number][4]
                    held[number] = name.as_py(), ids[4 * (size - left) :], size - left, size, left
                number += 1
                if packer.tokens > WAITING:
                    place(packer.drain(WAITING // 2))
                if len(rows) >= BATCH:
                    yield batch()
        place(packer.finish())
        if rows:
            yield batch()

    schema = f"id {id_type}, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select(id_col, text_col).mapInArrow(pack, schema).withColumnRenamed("id", id_col)
