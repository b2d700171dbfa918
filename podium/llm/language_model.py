"""Score texts with a suffix tree of word contexts learned from the corpus.

The tree's contexts are the words before a word, as many as the corpus repeats
often enough. A context is kept only if its own next-word distribution predicts
its training occurrences better than the shorter context does, each occurrence
left out of the counts that predict it. A word is scored in the longest kept
context that precedes it; every distribution is smoothed by that of the
context's suffix, down to single word frequencies.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.shards import MESSAGE, SHARD, Heard, answered, grouped, in_shards, messages, pack, squeeze, squeeze_keys, unpack, unsqueeze, unsqueeze_keys
from podium.llm.text import ODD, mix, word_hashes
from podium.session import brief_shuffles, checkpoint_dir

END = np.uint64(0x5851F42D4C957F2D)
# Gains travel as whole thousandths.
GAIN = 1000.0
# Bytes of a word's number within its shard.
PLACE = 4
# Bytes of text in a shard. A task holds one shard, or a bucket's part of all questions, which is as large.
SHARD_BYTES = 8 << 20


def _totals(_: int, heard: Heard):
    """Each key's sum over all shards, in the order sent, with the bucket's total and its number of keys above 0."""
    keys, sums = [unsqueeze_keys(k) for _, k, _ in heard], [unsqueeze(v) for _, _, v in heard]
    order, starts, group = grouped(np.concatenate(keys))
    total = np.add.reduceat(np.concatenate(sums)[order], starts) if len(starts) else np.zeros(0, np.int64)
    back = np.empty(len(order), np.int64)
    back[order] = total[group]
    known, start = pack(np.array([total.sum(), (total > 0).sum()], np.int64).view(np.uint64)), 0
    for (shard, _, _), k in zip(heard, keys):
        yield shard, known, squeeze(back[start : start + len(k)])
        start += len(k)


# A question to the corpus: ascending keys, and this shard's number for each.
Question = tuple[np.ndarray, np.ndarray]


def _distinct(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct keys, the sums of their values, and the key number at each place."""
    order, starts, group = grouped(keys)
    number = np.empty(len(keys), np.int64)
    number[order] = group
    return keys[order][starts], np.add.reduceat(values[order], starts) if len(starts) else np.zeros(0, np.int64), number


def _walk(words: np.ndarray, places: np.ndarray, train: np.ndarray, least: int, weight: float, depth: int) -> Generator[Question, tuple[np.ndarray, np.ndarray]]:
    """Score a shard's tokens, asking the corpus for the sums of keys on the way.

    ``words`` are the shard's distinct word hashes and ``places`` says which of
    them each token is. Returns each token's training count and its log10
    probabilities by single word frequencies and by the tree. One question
    takes both the counts of one length of context and the gains of the length
    before.
    """

    def smoothed(shorter: np.ndarray, together: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return (together + weight * shorter) / (seen + weight)

    tokens = words[places]
    count, (total, distinct) = yield words, np.bincount(places, train, len(words)).astype(np.int64)
    count = count[places]
    base = (count + 1) / (total + 1 * (distinct + 1))
    score = base.copy()
    begins = np.concatenate([[True], tokens[:-1] == END])
    # A text's first word has only its beginning before it, which every text's end stands for.
    context, seen = np.concatenate([[END], tokens[:-1]]), np.concatenate([[count[-1]], count[:-1]])
    gains, settle = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), None
    for length in range(1, depth + 2):
        open_ = np.flatnonzero(seen >= least) if length <= depth else np.zeros(0, np.int64)
        grams = mix(context[open_] * np.uint64(ODD) + tokens[open_])
        keys, sums, number = _distinct(grams, train[open_])
        asked = np.concatenate([gains[0], keys])
        order = np.argsort(asked, kind="stable")
        answer, _ = yield asked[order], np.concatenate([gains[1], sums])[order]
        back = np.empty(len(asked), np.int64)
        back[order] = answer
        if settle:
            at, longer, of_context = settle
            kept = back[: len(gains[0])][of_context] > 0
            score[at[kept]] = longer[kept]
        together, own, of = back[len(gains[0]) :][number], train[open_], seen[open_]
        # How much better than its suffix does each context predict its training occurrences here?
        without = smoothed(score[open_], np.maximum(together - own, 0), np.maximum(of - own, 0))
        gain = np.rint(GAIN * np.log(without / score[open_])).astype(np.int64) * own
        *gains, of_context = _distinct(mix(context[open_] ^ np.uint64(ODD)), gain)
        settle = open_, smoothed(score[open_], together, of), of_context
        context, seen = np.zeros(len(tokens), np.uint64), np.zeros(len(tokens), np.int64)
        after = open_[open_ < len(tokens) - 1]
        context[after + 1], seen[after + 1] = grams[: len(after)], together[: len(after)]
        seen[begins] = 0
    return count, np.log10(base), np.log10(score)


def _read(table: pa.Table, text_col: str, id_col: str) -> pa.Table:
    """One row for a shard: its ids, text sizes, training marks, distinct word hashes, and which of them each token is."""
    texts = (t.as_py() for t in table.column(text_col))
    hashes = [word_hashes(t.encode("utf-8", "surrogatepass").lower().split() if t else []) for t in texts]
    sizes = np.array([len(h) + 1 for h in hashes], np.uint64)
    words, places, counts = np.unique(np.concatenate([x for h in hashes for x in (h, [END])]).astype(np.uint64), return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which compress well.
    order = np.argsort(-counts, kind="stable")
    words, places = words[order], np.argsort(order)[places]
    ids = table.column(0).combine_chunks()
    ids = ids if isinstance(ids, pa.Array) else pa.concat_arrays(ids.chunks)
    parts = (pack(sizes), pack(table.column("__train").to_numpy().astype(np.uint64), 1), pack(words), pack(places.astype(np.uint64), PLACE))
    return pa.table([table.column(SHARD)[:1], pa.ListArray.from_arrays([0, len(ids)], ids), *([zstandard.compress(p)] for p in parts)], [SHARD, "ids", "sizes", "train", "words", "places"])


def shards_for(docs: DataFrame, text_col: str) -> int:
    """How many shards hold the texts, so that a task's memory depends neither on the corpus nor on the session's settings."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 8)).first()[0] or 0
    return 1 + size // SHARD_BYTES


def score_texts(
    docs: DataFrame,
    is_training: Column,
    least_count: int = 50,
    depth: int = 4,
    weight: float = 50.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scores of every document under a model of the training documents.

    Columns: the id, ``n_tokens`` (words, A-Z lower-cased, and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single word frequencies, one added to each) and
    ``score`` (by the context tree). Contexts are up to ``depth`` words long
    and occur at least ``least_count`` times in training, so a larger corpus
    has more of them; ``weight`` is how many observations a context's suffix
    is worth.

    A null or blank text is an end only. Without training documents all words
    are unknown and score 0. A null ``is_training`` counts as false.
    """
    checkpoint_dir(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        buckets = shards_for(docs, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    sharded = in_shards(docs.select(id_col, text_col, F.coalesce(is_training, F.lit(False)).alias("__train")), id_col, buckets)
    state = f"{SHARD} int, ids array<{id_type}>, sizes binary, train binary, words binary, places binary"
    # Numbered words take less room than texts and are hashed once for all questions.
    with brief_shuffles(docs.sparkSession):
        shards = sharded.groupBy(SHARD).applyInArrow(lambda table: _read(table, text_col, id_col), state).checkpoint()

    def walk(table: pa.Table, heard: pa.Table | None, step: int):
        """A shard's question number ``step``, or its scores if the walk ends before; earlier answers are given again."""
        sizes, train, words, places = (unpack(zstandard.decompress(table.column(c)[0].as_py()), w) for c, w in (("sizes", 8), ("train", 1), ("words", 8), ("places", PLACE)))
        order = np.argsort(words)
        words, places = words[order], np.argsort(order)[places.astype(np.int64)]
        told = sorted(zip(*(heard.column(c).to_pylist() for c in ("__bucket", "__keys", "__values")))) if heard is not None else []
        known = sum((unpack(k).view(np.int64) for b, k, _ in told if b < buckets), np.zeros(2, np.int64))
        going = _walk(words, places, np.repeat(train, sizes.astype(np.int64)).astype(np.int64), least_count, weight, depth)
        try:
            question = next(going)
            for s in range(step):
                answer = [unsqueeze(v) for b, _, v in told if b // buckets == s]
                question = going.send((np.concatenate([np.zeros(0, np.int64), *answer]), known))
            return question
        except StopIteration as end:
            return sizes.astype(np.int64), known, *end.value

    def send(step: int, table: pa.Table, heard: pa.Table | None = None) -> pa.Table:
        keys, sums = walk(table, heard, step)
        return messages(table.column(SHARD)[0].as_py(), keys, buckets, 8, lambda a, b: squeeze(sums[a:b]), silent=step > 0, coded=squeeze_keys)

    def later(step: int):
        return lambda table, heard: send(step, table, heard)

    with brief_shuffles(docs.sparkSession):
        replies = answered(shards.groupBy(SHARD).applyInArrow(lambda table: send(0, table), MESSAGE), _totals).checkpoint()
        for step in range(1, depth + 2):
            answers = answered(shards.groupBy(SHARD).cogroup(replies.groupBy(SHARD)).applyInArrow(later(step), MESSAGE), _totals).checkpoint()
            if answers.isEmpty():  # no context of this length is frequent enough
                break
            replies = replies.union(answers.withColumn("__bucket", F.col("__bucket") + F.lit(step * buckets)))

    def score(table: pa.Table, heard: pa.Table) -> pa.Table:
        sizes, known, count, base, own = walk(table, heard, depth + 2)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        of_doc = lambda x: np.add.reduceat(x, starts)
        columns = [table.column("ids").combine_chunks().flatten(), sizes, of_doc((count > 0).astype(np.int64)), np.full(len(sizes), known[0]), of_doc(base), of_doc(own)]
        return pa.table(columns, ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shards.groupBy(SHARD).cogroup(replies.groupBy(SHARD)).applyInArrow(score, schema).withColumnRenamed("id", id_col)
