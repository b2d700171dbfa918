"""Byte-pair encoding and decoding as streams with bounded memory.

The encoder reads a word symbol by symbol. For every prefix it keeps the last
token of the prefix's encoding: a token may end a prefix if the encoding of
what precedes it ends in a token that the merges leave beside it. Any later
token starts at most one token length back, so the merge list's sufficient
lookahead is the length of its longest token: tokens that the encodings of all
prefixes within that reach share can no longer change, and are emitted.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Entries of each generation of the encoder's tables.
CACHE = 350_000
# Longest words, in letters or bytes, that are looked up.
KEPT = 64


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def pattern(text: str) -> regex.Pattern:
    r"""A tokenizer file's pattern, in which \s means Unicode white space and no control characters."""
    return regex.compile(text.replace(r"\s", r"\p{White_Space}"))


class Recent:
    """A table of recently used entries: when full, those not used since it last filled up go."""

    def __init__(self, size: int) -> None:
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: object) -> bytes | None:
        found = self.old.get(key)
        if found is not None:
            self.put(key, found)
        return found

    def put(self, key: object, value: bytes) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class Encoder:
    """Encodes text with a tokenizer file: BPE over byte-level symbols with a word-end mark.

    Reads the file's normalizer steps (NFC, pattern replacement, lower case),
    its split pattern, its added tokens, and the vocabulary with merges.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.rank_of = {a + b: rank for (a, b), rank in self.ranks.items()}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.symbols = byte_symbols()
        self.lookahead = max(len(t.removesuffix(self.end) if self.end else t) for t in self.vocab)
        # Tokens that encoding can yield: single symbols and results of merges.
        singles = {s for c in self.symbols.values() for s in (c, c + self.end)}
        self.usable = {t for t in self.vocab if t in self.halves or t in singles}
        self.steps = spec["normalizer"].get("normalizers", [spec["normalizer"]]) if spec["normalizer"] else []
        self.replace = {s["pattern"]["Regex"]: pattern(s["pattern"]["Regex"]) for s in self.steps if s["type"] == "Replace"}
        splits = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        self.split = next(pattern(p["pattern"]["Regex"]) for p in splits if p["type"] == "Split")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.runs, self.words = Recent(CACHE), Recent(CACHE)
        self.beside: dict[tuple[str, str], bool] = {}

    def stays(self, left: str, right: str) -> bool:
        """Do the merges leave these two tokens side by side?

        Undoes the merges next to the border, the latest first: had the border
        itself been merged before one of them, they would not have happened.
        """
        limit = len(self.ranks)
        while self.ranks.get((left, right), limit) >= limit:
            a, b = self.rank_of.get(left, -1), self.rank_of.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:
                # Of equal merges the left one comes first.
                limit, right = b + 1, self.halves[right][0]
        return False

    def tokens(self, letters: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, each as soon as no further letter can change it.

        Holds the last tokens of at most ``lookahead`` prefixes and the chains
        they hang on.
        """
        reach, usable, beside = self.lookahead, self.usable, self.beside
        # Of each prefix since the last emitted token: its last token, and where that starts.
        last: list[str | None] = [None]
        start: list[int] = [0]
        read, emitted, stream = "", False, iter(letters)
        letter = next(stream, None)
        while letter is not None:
            following = next(stream, None)
            read += letter
            seen = read if following is not None else read + self.end
            at, token, begin = len(read), None, 0
            # Only one token can end the prefix; short ones are the likeliest.
            for begin in range(at - 1, max(-1, at - 1 - reach), -1):
                token = seen[begin:]
                if token in usable:
                    left = last[begin]
                    if left is None:
                        if begin == 0 and not emitted:
                            break
                        continue
                    fits = beside.get((left, token))
                    if fits is None:
                        if len(beside) >= CACHE:
                            beside.clear()
                        fits = beside[left, token] = self.stays(left, token)
                    if fits:
                        break
            else:
                token = None
            last.append(token)
            start.append(begin)
            letter = following
            if at >= 4 * reach:
                gone, chain = self._settled(last, start, at - reach)
                if gone:
                    yield from chain
                    # The last emitted token stays as the left neighbour of what follows.
                    read, last, start, emitted = read[gone:], last[gone:], [max(0, s - gone) for s in start[gone:]], True
        yield from self._chain(last, start, len(read))

    @staticmethod
    def _chain(last: list[str | None], start: list[int], at: int) -> list[str]:
        out = []
        while at > 0:
            out.append(last[at])
            at = start[at]
        return out[::-1]

    def _settled(self, last: list[str | None], start: list[int], since: int) -> tuple[int, list[str]]:
        """Where the encodings of all prefixes from ``since`` on part, and the tokens before that."""
        live = {at for at in range(since, len(last)) if last[at] is not None}
        while len(live) > 1:
            top = max(live)
            live.discard(top)
            live.add(start[top])
        at = live.pop() if live else 0
        return at, self._chain(last, start, at)

    def normalized(self, text: str) -> str:
        for step in self.steps:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = self.replace[step["pattern"]["Regex"]].sub(step["content"], text)
            elif step["type"] == "Lowercase":
                # Letter by letter, so that no letter's lower case depends on its neighbours.
                text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return text

    def word(self, word: str) -> bytes:
        """Ids of one word that the split pattern found."""
        ids = self.words.new.get(word) or self.words.get(word)
        if ids is None:
            letters = (self.symbols[b] for b in word.encode("utf-8", "surrogatepass"))
            ids = b"".join(self.vocab[t].to_bytes(4, "little") for t in self.tokens(letters))
            if len(word) <= KEPT:
                self.words.put(word, ids)
        return ids

    def run(self, run: bytes) -> bytes:
        """Ids of a run of UTF-8 text without white space and added tokens."""
        ids = self.runs.get(run)
        if ids is None:
            ids = b"".join(map(self.word, self.split.findall(self.normalized(run.decode("utf-8", "surrogatepass")))))
            if len(run) <= KEPT:
                self.runs.put(run, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit numbers.

        White space ends words, so the text is encoded run by run, and runs
        seen before are looked up.
        """
        out, at = [], 0
        marks = [*self.marks.finditer(text)] if self.added else []
        for begin, end, mark in [*((m.start(), m.end(), m[0]) for m in marks), (len(text), len(text), None)]:
            for run in text[at:begin].encode("utf-8", "surrogatepass").split():
                ids = self.runs.new.get(run)
                out.append(self.run(run) if ids is None else ids)
            if mark is not None:
                out.append(self.added[mark].to_bytes(4, "little"))
            at = end
        return b"".join(out)


class Decoder:
    """Turns ids into text one token at a time.

    With ``pieces``, the result is what a tokenizer file without a decoder
    gives: the tokens as written in the vocabulary, joined by spaces.
    Otherwise the bytes behind the tokens are decoded as UTF-8; bytes of an
    unfinished character wait for the next token, and a word-end mark gives a
    space.
    """

    def __init__(self, tokenizer_json: str, pieces: bool = False) -> None:
        spec = json.loads(tokenizer_json)
        self.end = spec["model"].get("end_of_word_suffix") or ""
        self.of = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.added = {t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {c: b for b, c in byte_symbols().items()}
        self.pieces = pieces

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        first, state = True, codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.of.get(i)
            if token is None:
                continue
            if self.pieces:
                yield token if first else " " + token
            elif i in self.added:
                yield state.decode(b"", True) + token
            else:
                closed = bool(self.end) and token.endswith(self.end)
                token = token.removesuffix(self.end) if closed else token
                yield state.decode(bytes(self.bytes_of[c] for c in token), closed) + " " * closed
            first = False
        yield state.decode(b"", True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.stream(ids))


_CODERS: dict[int, tuple[Encoder, Decoder]] = {}


def coders(tokenizer_json: str) -> tuple[Encoder, Decoder]:
    """The process's encoder and decoder for a tokenizer file's content; they keep what they have looked up."""
    key = hash(tokenizer_json)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = Encoder(tokenizer_json), Decoder(tokenizer_json, pieces=True)
    return _CODERS[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every document: its token ids as little-endian 32-bit numbers, and the text they decode to.

    A null text is encoded as an empty one: no ids. The tokenizer file is read
    once, where the job is planned, and goes to the tasks with it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = coders(content.value)
        for part in parts:
            # Few texts at a time: a batch may hold thousands of long ones.
            for start in range(0, len(part), 256):
                few = part.slice(start, 256)
                ids = [encoder.encode(t.as_py() or "") for t in few.column(1)]
                texts = [decoder.decode(memoryview(i).cast("I")) for i in ids]
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, decoded string"
    return docs.select(id_col, text_col).mapInArrow(batches, schema).withColumnRenamed("id", id_col)
