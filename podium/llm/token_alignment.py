"""Align the tokens that two tokenizers cut a text into, and count which ids go together.

Each tokenizer says where its tokens lie: one in characters, the other in
bytes. These spans give the coarse cuts. A character that is split over several
tokens, or spelled out in byte tokens, gets its inner cuts from the bytes that
the tokens decode to.

Neither tokenizer joins a word to what stands before its space. Texts are
therefore aligned a word at a time, behind a table of recent words, and whole
texts are put together from the words' tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from podium.llm.bpe import byte_symbols
from podium.llm.shards import MESSAGE, SHARD, Heard, answered, bucket_count, bucket_ends, in_shards, messages, pack, unpack
from podium.session import scratch_dir

# A space between two characters that are no white space themselves.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Words whose alignments a task keeps.
KEPT_WORDS = 800_000
# Spreads ids over 32 bits; every id keeps a value of its own.
SPREAD = np.uint64(0x9E3779B1)

# (tokens of A, tokens of B, groups, linked id pairs as 64-bit numbers, groups as text)
Aligned = tuple[int, int, int, bytes, str]


class Aligner:
    """Tokens of a byte-level tokenizer (A, a tokenizers file) and of a sentencepiece model (B) in one text."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        to_byte = {symbol: byte for byte, symbol in byte_symbols().items()}
        special = {i for i, token in self.a.get_added_tokens_decoder().items()}
        self.bytes_a = {i: bytes(to_byte[c] for c in t) for t, i in self.a.get_vocab().items() if i not in special}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelled = [self.b.is_byte(i) for i in range(len(pieces))]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if s else p.replace("▁", " ").encode() for p, s in zip(pieces, self.spelled)]
        self.seen: dict[str, Aligned | None] = {}

    def words(self, texts: Iterable[str]) -> list[list[str]]:
        """Each text's words, all of which ``seen`` then knows."""
        cut = [BETWEEN_WORDS.split(text) for text in texts]
        if len(self.seen) > KEPT_WORDS:
            self.seen.clear()
        new = [w for w in dict.fromkeys(w for words in cut for w in words) if w not in self.seen]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            coded = self.a.encode_batch([" " + w for w in part], add_special_tokens=False)
            self.seen.update(zip(part, map(self.align, part, coded, self.b.encode(part, return_type="proto", num_threads=1))))
        return cut

    def align(self, word: str, coded, pieces) -> Aligned | None:
        """The alignment of one stretch of text; None if its tokens do not spell it."""
        ids_a, spans = coded.ids, coded.offsets
        whole = (" " + word).encode("utf-8", "surrogatepass")
        bytes_a, bytes_b, spelled = self.bytes_a, self.bytes_b, self.spelled
        if b"".join([bytes_a.get(i, b"") for i in ids_a]) != whole:
            return None
        if len(whole) == len(word) + 1:
            # Every character is one byte.
            ends_a = [end for _, end in spans]
        else:
            byte_at = [0, *accumulate(len(c.encode("utf-8", "surrogatepass")) for c in " " + word)]
            ends_a, end = [], 0
            for i, (_, last), (following, _) in zip(ids_a, spans, [*spans[1:], (len(word) + 1, 0)]):
                # A character that the next token goes on with is cut by the bytes of this one.
                end = end + len(bytes_a[i]) if following < last else byte_at[last]
                ends_a.append(end)
        ids_b, ends_b, end = [], [], 0
        for piece in pieces.pieces:
            i = piece.id
            # The spans are those of the text without the space before it.
            end = end + 1 if spelled[i] else piece.end + 1
            ids_b.append(i)
            ends_b.append(end)
        if b"".join([bytes_b[i] for i in ids_b]) != whole:
            return None
        return joined(ids_a, ends_a, ids_b, ends_b)


def joined(ids_a: list[int], ends_a: list[int], ids_b: list[int], ends_b: list[int]) -> Aligned:
    """Groups between common ends, and the pairs of ids whose tokens overlap."""
    links, groups = array("Q"), []
    others, y = zip(ids_b, ends_b), 0
    own_a, own_b, right = "", "", 0
    for a, left in zip(ids_a, ends_a):
        own_a = f"{own_a},{a}" if own_a else f"{a}"
        if right > y:
            # The last token of B reaches into this one.
            links.append(b << 32 | a)
        while right < left:
            b, right = next(others)
            own_b = f"{own_b},{b}" if own_b else f"{b}"
            links.append(b << 32 | a)
        if right == left:
            groups.append(f"{own_a}|{own_b}")
            own_a = own_b = ""
        y = left
    return len(ids_a), len(ids_b), len(groups), links.tobytes(), ";".join(groups)


def _spread(pairs: np.ndarray) -> np.ndarray:
    """Pairs with the id of B as a hash in the upper half, which decides where they are counted."""
    return ((pairs >> np.uint64(32)) * SPREAD & np.uint64(0xFFFFFFFF)) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)


def _count_pairs(_: int, heard: Heard) -> Iterator[tuple[int, bytes, bytes]]:
    """Tell each shard how often its pairs occur in all, and which of them are the most frequent ones of their id of B."""
    keys = [unpack(k) for _, k, _ in heard]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.uint64)
    np.add.at(total, place, np.concatenate([unpack(v) for _, _, v in heard]))
    starts = np.flatnonzero(np.append(True, found[1:] >> np.uint64(32) != found[:-1] >> np.uint64(32)))
    best = total == np.repeat(np.maximum.reduceat(total, starts), np.diff(np.append(starts, len(found))))
    answer, at = total << np.uint64(1) | best, 0
    for (shard, _, _), own in zip(heard, keys):
        yield shard, pack(own), pack(answer[place[at : at + len(own)]])
        at += len(own)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each row's part of ``values``, which ends at ``ends``."""
    so_far = np.append(0, np.cumsum(values.astype(np.int64)))
    return np.diff(so_far[np.append(0, ends)])


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text, and how usual their pairs are in all texts.

    Texts are read with one space before them, special tokens as plain text.
    Returns ``id_col``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches
    between places where tokens of both end), ``n_links`` (pairs of tokens
    that overlap), ``n_best`` (links whose ids no other id of A is linked to
    the same id of B more often), ``count_sum`` (how often each link's ids are
    linked in all texts, added up) and ``groups`` (sha256 of the groups as
    text, '' without tokens).

    A text that is null or empty, or that a tokenizer does not spell byte for
    byte, has no tokens. Rows with one id are texts of their own. An empty
    table gives an empty one; other columns are left out.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_json, piece_model)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                rows = []
                for words in aligner.words(t or "" for t in part.column(1).to_pylist()):
                    found = [aligner.seen[w] for w in words] if words != [""] else [None]
                    if None in found:
                        rows.append((0, 0, 0, 0, "", b"", b""))
                        continue
                    a, b, groups, links, text = zip(*found)
                    pairs = np.frombuffer(b"".join(links), np.uint64)
                    own, often = np.unique(pairs, return_counts=True)
                    digest = hashlib.sha256(";".join(text).encode()).hexdigest()
                    # Ascending pairs by their distances, which compress well.
                    rows.append((sum(a), sum(b), sum(groups), len(pairs), digest, pack(np.diff(own, prepend=np.uint64(0)), 6), pack(often.astype(np.uint64), 4)))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *counts, "groups", "pairs", "often"])

    schema = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, often binary"
    folder = scratch_dir(spark, "alignment")
    docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, schema).write.parquet(folder)
    coded = in_shards(spark.read.schema(schema).parquet(folder), "id")

    def opened(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All documents' pairs, how often each has them, and where each document's end."""
        pairs = [_spread(np.cumsum(unpack(p, 6), dtype=np.uint64)) for p in table.column("pairs").to_pylist()]
        often = [unpack(o, 4) for o in table.column("often").to_pylist()]
        none = np.zeros(0, np.uint64)
        return np.concatenate([none, *pairs]), np.concatenate([none, *often]), np.cumsum([len(p) for p in pairs], dtype=np.int64)

    def ask(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        pairs, often, _ = opened(table)
        own, place = np.unique(pairs, return_inverse=True)
        total = np.zeros(len(own), np.uint64)
        np.add.at(total, place, often)
        return messages(key[0].as_py(), own, buckets, 8, lambda a, b: pack(total[a:b]))

    def rate(_: tuple[pa.Scalar], table: pa.Table, heard: pa.Table) -> pa.Table:
        pairs, often, ends = opened(table)
        keys = np.concatenate([np.zeros(0, np.uint64), *map(unpack, heard.column("__keys").to_pylist())])
        answers = np.concatenate([np.zeros(0, np.uint64), *map(unpack, heard.column("__values").to_pylist())])
        order = np.argsort(keys)
        answer = answers[order][np.searchsorted(keys[order], pairs)] if len(pairs) else pairs
        sums = {"n_best": _sums((answer & np.uint64(1)) * often, ends), "count_sum": _sums((answer >> np.uint64(1)) * often, ends)}
        return pa.table({id_col: table.column("id")} | {c: table.column(c) for c in counts} | {n: pa.array(v) for n, v in sums.items()} | {"groups": table.column("groups")})

    asked = coded.select(SHARD, "pairs", "often").groupBy(SHARD).applyInArrow(ask, MESSAGE)
    replies = answered(asked, _count_pairs)
    out = f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return coded.groupBy(SHARD).cogroup(replies.groupBy(SHARD)).applyInArrow(rate, out)


def read_tokenizers(byte_level_path: str, piece_path: str) -> tuple[str, bytes]:
    """The contents of a tokenizers file and of a sentencepiece model, to be sent to the tasks."""
    with open(byte_level_path, encoding="utf-8") as text, open(piece_path, "rb") as model:
        return text.read(), model.read()
