"""Remove lines that repeat another line of the corpus, word for word or nearly so.

Each distinct line gets a MinHash signature of character shingles. Lines whose
signatures agree in a band are candidates, the exact Jaccard similarity of
their shingles decides, and each connected component of similar lines keeps
its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.shards import MESSAGE, bucket_count, grouped, messages, pack, unpack
from podium.llm.text import ODD, mix
from podium.session import brief_shuffles, checkpoint_dir

# Characters of the shingles that decide: one changed character leaves lines of 40 characters or more similar.
SHINGLE = 4
# Signatures of lines from LONG characters on look at longer shingles, which lines of one language rarely share by
# chance, so that few rows make a band. Lines up to SHORT characters have a signature of the deciding shingles.
SIGNED_SHINGLE, LONG, SHORT = 8, 20, 28
# Three rows in each of fifteen bands find two lines of similarity 0.8 with probability 0.99, if their differences are spread out.
BANDS, ROWS = 15, 3
# Where a signature's row without a shingle of its own looks for one: all rows, in an order of its own.
ELSEWHERE = np.random.default_rng(0).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1)
NONE = np.uint64(2**64 - 1)
# Lines whose shingles a task holds at once.
AT_ONCE = 2000
# Bytes of a band's hash that travel; its bucket tells the highest bits. Bands that agree in them by chance only add candidates.
BAND_BYTES = 5
# Lines of a band that one task compares with each other, or with as many others.
BLOCK = 1000
# Columns of 64 bits each that bound how many shingles two lines have in common.
PARITY = [f"parity{i}" for i in range(8)]
# Bytes of a table that joins may send to every executor. The hash table that Spark builds of it on the way takes
# several times as many in the driver, so all other joins ask for a shuffle, whatever Spark expects of their size.
BROADCAST = 4 << 20


def shingle_hashes(lines: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` characters, 4 or 8, one line after the other, and their number in each line.

    A shorter line is one run.
    """
    lines = [line.ljust(length, "\0") for line in lines]
    h = mix(np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) * np.uint64(ODD))
    for step in (1, 2, 4)[: length.bit_length() - 1]:
        h = mix(h[:-step] * np.uint64(ODD) + h[step:])
    runs = np.array([len(line) for line in lines], np.int64) - length + 1
    # Runs that begin in one line and end in the next are left out.
    return h[np.arange(runs.sum()) + np.repeat(np.arange(len(lines)) * (length - 1), runs)], runs


def shingle_sets_of(lines: list[str]) -> np.ndarray:
    """The distinct deciding shingles of up to 65,536 lines, ascending: a line's number in 16 bits, then 48 bits of a hash."""
    h, runs = shingle_hashes(lines, SHINGLE)
    return np.unique((np.repeat(np.arange(len(lines), dtype=np.uint64), runs) << np.uint64(48)) | (h >> np.uint64(16)))


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time for the arrays of all their shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def signed(lines: list[str], length: int) -> np.ndarray:
    """A hash of each band of the lines' MinHash signatures over all shingles of ``length`` characters, 4 or 8.

    Each shingle belongs to one row, which keeps its smallest. Rows without
    any take the value of another row, so that lines of few different shingles
    have whole signatures too.
    """
    h, runs = shingle_hashes(lines, length)
    count = BANDS * ROWS
    row = (((h >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(lines) * count, NONE)
    np.minimum.at(least, np.repeat(np.arange(len(lines)) * count, runs) + row, h)
    least = least.reshape(-1, count)
    filled, (line, place) = least.copy(), np.nonzero(least == NONE)
    for turn in range(count):
        if not len(line):
            break
        filled[line, place] = least[line, ELSEWHERE[place, turn]]
        still = filled[line, place] == NONE
        line, place = line[still], place[still]
    rows = filled.reshape(len(lines), BANDS, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64) + np.uint64(BANDS * length), (len(lines), 1))
    for r in range(ROWS):
        bands = mix(bands * np.uint64(ODD) + rows[:, :, r])
    return bands.view(np.int64)


def with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bands) of lines (id, line).

    Lines of middling length have two signatures, so that two similar lines
    always have one of the same kind.
    """
    for batch in in_slices(batches):
        texts = batch.column("line").to_pylist()
        sizes = np.array([len(t) for t in texts])
        kinds = [(np.flatnonzero(chosen), length) for chosen, length in ((sizes >= LONG, SIGNED_SHINGLE), (sizes <= SHORT, SHINGLE)) if chosen.any()]
        bands = np.concatenate([signed([texts[i] for i in at], length) for at, length in kinds])
        of = np.concatenate([at for at, _ in kinds])
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))]) * BANDS
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[np.argsort(of, kind="stable")].ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "bands"])


def signatures(lines: DataFrame) -> DataFrame:
    """(id, bands): the bands of each line's signatures."""
    return lines.select("id", "line").mapInArrow(with_bands, "id long, bands array<long>")


def shared_bands(lines: DataFrame) -> DataFrame:
    """(band, first, id) of the lines in each band that several different lines have; ``first`` is the band's smallest id.

    Lines are signed where they are read, so their texts are not shuffled.
    """
    buckets = bucket_count(lines.sparkSession)

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(np.unique(batch.column("id").to_numpy(), return_index=True)[1]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_bands(once(batches)):
            bands = batch.column("bands")
            ids = np.repeat(batch.column("id").to_numpy(), np.diff(bands.offsets.to_numpy())).view(np.uint64)
            keys = bands.flatten().to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            yield from messages(0, keys, buckets, BAND_BYTES, lambda a, b: pack(ids[a:b])).to_batches()

    def meet(bucket: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(x.as_py(), BAND_BYTES) for x in table.column("__keys")]).view(np.int64)
        ids = np.concatenate([unpack(x.as_py()) for x in table.column("__values")]).view(np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids = keys[new], ids[new]
        _, starts, group = grouped(keys)
        several = np.bincount(group)[group] > 1
        columns = keys + (bucket[0].as_py() << 8 * BAND_BYTES), ids[starts][group], ids
        return pa.table([c[several] for c in columns], ["band", "first", "id"])

    return lines.select("id", "line").mapInArrow(send, MESSAGE).groupBy("__bucket").applyInArrow(meet, "band long, first long, id long")


def across(members: DataFrame, marked: DataFrame | None = None, threshold: float = 0.0) -> DataFrame:
    """(a, b) for all pairs of lines that share a band but no component and may be similar, from (band, id, component).

    ``marked`` has each line's ``size`` and parity bits (see ``shingle_sets``).
    Both tell how many shingles two lines differ in at least, so no similar
    pair is left out; without them all pairs may be similar. A large band is
    cut into blocks, and each two of them meet in a group of their own, so
    that no task has to compare a whole band.
    """
    if "blocks" not in members.columns:
        members = members.join(members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "band")
    if marked is None:
        marked = members.select("id", F.lit(0).alias("size"), *(F.lit(0).cast("long").alias(p) for p in PARITY)).distinct()
    rows = members.join(marked.hint("merge"), "id").withColumn("own", F.pmod("id", "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    facts = ["own", "id", "component", "size", *PARITY]
    rows = rows.select("band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), *facts).checkpoint()
    left, right = (rows.select("band", "x", "y", *(F.col(c).alias(f"{c}_{side}") for c in facts)) for side in "ab")
    differ = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITY), F.lit(0))
    most = (1 - threshold) / (1 + threshold) * (F.col("size_a") + F.col("size_b")) + 1e-6
    met = left.join(right.hint("merge"), ["band", "x", "y"]).where("id_a < id_b AND component_a <> component_b AND (x = y OR own_a <> own_b)")
    met = met.where((F.abs(F.col("size_a") - F.col("size_b")) <= most) & (differ <= most))
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def line_components(lines: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of the distinct lines that are similar to another one; both are line ids.

    Every line of a band is compared with the band's first line, which
    connects most groups at one comparison for each line. Then all pairs of a
    band that these links leave in different components are compared, so that
    no link is lost and a large group of similar lines is not compared pair by pair.
    """
    members = shared_bands(lines).checkpoint()
    tried = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct().checkpoint()
    sets = shingle_sets(members.select("id"), lines)
    found = connected_components(similar(tried, sets, threshold)).checkpoint()
    # A band of two lines is settled, as is one whose lines are all connected.
    placed = members.join(found.withColumnRenamed("node", "id").hint("merge"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), blocks)
    open_lines = placed.join(mixed.where("n > 2 AND low < high").select("band", "blocks").hint("merge"), "band").checkpoint()
    marked = with_parity(sets.join(open_lines.select("id").distinct().hint("merge"), "id", "left_semi"))
    more = similar(across(open_lines, marked, threshold).join(tried.hint("merge"), ["a", "b"], "left_anti"), sets, threshold)
    return connected_components(found.union(more), "node", "component")


def shingle_sets(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """(id, line) of the lines with these ids, each once. Their sets are built where they are compared, as lines take less room."""
    asked = sent_if_small(ids.distinct().checkpoint(), F.lit(8))
    return lines.join(asked, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("line")).checkpoint()


def with_parity(sets: DataFrame) -> DataFrame:
    """(id, size, parity bits) of shingle sets: each shingle flips one of the bits, so two sets differ in at least as many shingles as bits."""
    places = 64 * len(PARITY)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = shingle_sets_of(batch.column("line").to_pylist())
            line = (found >> np.uint64(48)).astype(np.int64)
            flips = np.bincount(line * places + (found % np.uint64(places)).astype(np.int64), minlength=batch.num_rows * places) % 2
            bits = np.packbits(flips.astype(np.uint8).reshape(batch.num_rows, places), axis=1).view(np.int64)
            sizes = np.bincount(line, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *(pa.array(b) for b in bits.T.copy())], ["id", "size", *PARITY])

    return sets.select("id", "line").mapInArrow(mark, ", ".join(f"{c} long" for c in ("id", "size", *PARITY)))


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs of line ids whose shingles have at least ``threshold`` in common, of all that either has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring pairs often have a line in common.
        shingles = lru_cache(64)(lambda line: {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))})

        def enough(x: set[str], y: set[str]) -> bool:
            common = len(x & y)
            return common >= threshold * (len(x) + len(y) - common)

        for batch in batches:
            kept = [enough(shingles(x.as_py()), shingles(y.as_py())) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left, right = sets.toDF("a", "x"), sets.toDF("b", "y")
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def sent_if_small(rows: DataFrame, size: Column) -> DataFrame:
    """Checkpointed ``rows``, marked for broadcast if their ``size`` expressions add up to at most ``BROADCAST`` bytes, else for a shuffle."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST else rows.hint("merge")


def without(lines: Column, gone: Column) -> Column:
    """The array ``lines`` without those at the ascending places ``gone``, which are counted from 0."""

    def parts(every: Column) -> Column:
        """The runs of lines between two that go."""
        before = lambda i: F.coalesce(F.get(gone, i - 1), F.lit(-1))
        return F.transform(F.array_append(gone, F.size(every)), lambda place, i: F.slice(every, before(i) + 2, place - before(i) - 1))

    return F.flatten(F.element_at(F.transform(F.array(lines), parts), 1))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that are similar to an earlier line, by document id and place; adds ``n_lines`` and ``n_removed``.

    Lines end at line feeds. Two lines are similar if the Jaccard similarity
    of their character shingles reaches ``threshold``; of lines connected by
    similarity, the first stays. Blank lines stay and are not counted. A null
    text stays null and has no lines; a text that loses all lines becomes
    empty. Columns named ``n_lines`` or ``n_removed`` are replaced, others kept.

    Rows that share an id but not a text are documents of their own, in no
    particular order. Rows that share both are one document: each copy keeps
    what the document keeps, so no text is lost.
    """
    checkpoint_dir(docs.sparkSession)
    split = F.split(F.col(text_col), "\n")
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"), split.alias("lines"))
    places = texts.select("doc", "text_key", F.posexplode("lines").alias("place", "line")).where("line RLIKE '\\\\S'")
    lines = places.withColumn("id", F.xxhash64("line"))
    with brief_shuffles(docs.sparkSession):
        found = line_components(lines, threshold)
    # Of each line that occurs twice or is similar to another one: the one place that keeps it.
    met = lines.select("doc", "text_key", "place", "id").join(found.withColumnRenamed("node", "id").hint("merge"), "id", "left")
    met = met.select(F.struct("doc", "text_key", "place").alias("at"), F.coalesce("component", "id").alias("key"))
    keeper = met.groupBy("key").agg(F.min("at").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("key", "keeper")
    gone = met.join(keeper.hint("merge"), "key").where(~F.col("at").eqNullSafe(F.col("keeper"))).select("at.*")
    drops = gone.groupBy("doc", "text_key").agg(F.sort_array(F.collect_set("place")).alias("__gone"))
    with brief_shuffles(docs.sparkSession):
        drops = drops.select(F.col("doc").alias("__doc"), F.col("text_key").alias("__text_key"), "__gone").checkpoint()
        drops = sent_if_small(drops, F.size("__gone") * 4 + 48)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_removed")]
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("__doc")) & (F.xxhash64(text_col) == F.col("__text_key"))
    return docs.join(drops, same, "left").select(
        *others,
        F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(without(split, F.col("__gone")), "\n")).alias(text_col),
        F.coalesce(F.size(F.filter(split, lambda line: line.rlike(r"\S"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
