"""Corpus operators against plain versions of them, on small tables with odd rows (all texts are made up)."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import line_dedup
from podium.llm.bpe import Decoder, Encoder
from podium.llm.components import connected_components
from podium.llm.fingerprints import Fingerprint, compare_with_edits
from podium.llm.language_id import fit_languages, identify_languages
from podium.llm.language_model import score_texts
from podium.llm.license_scan import scan_licences
from podium.llm.line_dedup import remove_repeated_lines
from podium.llm.packing import Packer, Words, pack_documents
from podium.llm.queries import tokenizer_file
from podium.llm.simhash_dedup import fingerprint, near_duplicates
from podium.llm.substring_dedup import remove_repeated_passages
from podium.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, id string, line string, path string, lang string"


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null, blank, short and long texts; columns whose names operators use too."""
    base = [sentence(i) for i in range(8)]
    texts = base + [base[0], base[0], base[1] + " end", "x " + " ".join(base[2].split()[5:30]) + " y", None, "", " \n\t", "one", "é漢字 ß", "word " * 3000]
    texts += [base[3] + "\n" + sentence(90), base[3][:-1] + "z\n\n" + sentence(91)]
    return spark.createDataFrame([(i * 3, t, "i", "l", f"a/b{i % 3}/f{i}", None) for i, t in enumerate(texts)], SCHEMA)


def rows(df):
    return [tuple(r) for r in df.select("doc_id", "text").collect()]


def test_repeated_passages_match_a_plain_search(docs):
    words = {i: (t or "").encode().split() for i, t in rows(docs)}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(13)}
        left = b" ".join(w for at, w in enumerate(own) if at not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].text, found[i].line) == (len(own), len(gone), left, "l")


def test_nearest_vectors_match_a_plain_search(spark):
    draw = random.Random(1)
    vectors = [(i, [draw.choice([-1.0, -0.3, 0.2, 0.7]) for _ in range(40)]) for i in range(90)]
    odd = [(90, None), (91, [float("nan")] * 40), (92, [None] * 40), (93, [math.inf] * 40)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, vector_block=16).collect()
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors}
    for q in range(0, 90, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_languages_of_held_out_texts(spark):
    speech = {"de": "der hund und die katze schlafen nicht ", "en": "the dog and the cat are not sleeping ", "es": "el perro y la gata no duermen aqui "}
    made = lambda lang, i: " ".join(random.Random(i).choices(speech[lang].split(), k=12))
    table = spark.createDataFrame([(i, made(lang, i), lang) for i in range(60) for lang in speech] + [(99, None, "en"), (100, "123", None)], "doc_id long, text string, lang string")
    found = identify_languages(table, fit_languages(table.where("doc_id < 40"))).where("doc_id >= 40").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 99 else r.lang) and 0 <= r.lang_score <= 1 for r in found)


def test_fingerprints_estimate_and_merge(docs):
    a, b = sentence(1, 3000), sentence(2, 3000)
    both = Fingerprint.of(a).merge(Fingerprint.of(b))
    assert abs(both.distinct() - 6000) < 1500 and Fingerprint.of(a).containment(both) > 0.7
    assert Fingerprint.of(a).resemblance(Fingerprint.of(b)) == 0 and Fingerprint.read(both.text()).resemblance(both) == 1
    texts = sorted(rows(docs), reverse=True)
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    for (i, t), (_, after) in zip(texts, texts[1:] + texts[:1]):
        assert found[i].n_chars == len(t or "") and found[i].near_next == pytest.approx(Fingerprint.of(t).resemblance(Fingerprint.of(after)))


def test_near_duplicates_match_all_pairs(docs):
    prints = {i: fingerprint(t, 4) for i, t in rows(docs)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_encoding_equals_the_library():
    path = tokenizer_file()
    with open(path) as file:
        content = file.read()
    library, own, decoder, draw = Tokenizer.from_file(path), Encoder(content), Decoder(content, pieces=True), random.Random(5)
    texts = ["", "It's\x1c fine<|endoftext|>now", "ΣΑΣ İ", "a" * 900, "".join(draw.choice("inthegro") for _ in range(5000))]
    for text in texts + ["".join(draw.choice("abth ing'.é漢́\n<|>0") for _ in range(50)) for _ in range(300)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert [*memoryview(own.encode(text)).cast("I")] == ids and decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert Decoder(content).decode(memoryview(own.encode("größe 漢字")).cast("I")) == "größe 漢字 "


def test_words_get_the_ids_of_whole_texts():
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = Words(file.read())
    marks = " ".join(f"a{chr(c)}b, {chr(c)}." for c in range(33, 0x600))
    # Made up: letters, marks and white space that normalizing, lower case or the pattern treat in their own ways.
    odd = ["", " \n", "don't. it's! x's, ''s 12,5 a1. b_ (c) **", "\u01c5 Stra\u00dfe, \u03a3\u0391\u03a3. e\u0301tude \ufb01n.", "x\u00a0y q\x85r", "<|endoftext|>z"]
    for text in [marks, *odd, *odd]:
        assert words.encode(text) == words.whole(text)


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(tokenizer_file())
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows(docs)}
    windows, at = defaultdict(list), defaultdict(int)
    for r in sorted(pack_documents(docs, tokenizer_file(), longest=64).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        at[r.doc_id] += r.length
        windows[r.sequence_id].append((r.offset, r.length, r.tier))
    assert dict(at) == {i: len(x) for i, x in ids.items()}
    for pieces in windows.values():
        pieces.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and sum(p[1] for p in pieces) == pieces[0][2]


def test_long_documents_are_packed_whole(spark):
    texts = ["word other " * 150_000, "short", "a b c " * 1_000, None]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), tokenizer_file()).collect()
    words = Words(open(tokenizer_file(), encoding="utf-8").read())
    for i, text in enumerate(texts):
        ids = words.encode(text or "") + (1).to_bytes(4, "little")
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed if r.doc_id == i)
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:n]) for n in range(len(pieces))]
        assert all(crc == zlib.crc32(ids[4 * start : 4 * (start + length)]) and size == len(ids) // 4 for start, length, crc, size in pieces)
        assert sum(p[1] for p in pieces) == len(ids) // 4


def test_short_documents_fill_windows_of_their_own_length():
    draw, packer = random.Random(4), Packer(2048, 256, 1 << 14)
    lengths = [draw.choice([draw.randint(1, 250), draw.randint(300, 500), draw.randint(1100, 5000)]) for _ in range(3000)]
    placed = [piece for i, n in enumerate(lengths) for piece in packer.add(i, n)] + [*packer.finish()]
    tokens, groups, own = defaultdict(int), defaultdict(int), 0
    for document, _, length, _, _, tier, group in placed:
        tokens[tier] += length
        groups[group, tier] += length
        own += length if lengths[document] <= 500 and tier <= 512 else 0
    assert sum(tokens.values()) == sum(lengths) and len({g for g, _ in groups}) == len(groups)
    assert own > 0.8 * sum(n for n in lengths if n <= 500) and {256, 512, 1024, 2048} <= set(tokens)
    assert all(sum(n != 1 << 14 for (_, t), n in groups.items() if t == tier) <= 1 for tier in tokens)


def test_lines_keep_the_first_of_similar_ones(docs):
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert found[24].text == "" and found[27].n_removed == 1 and found[36].text is None
    assert found[54].text == sentence(90) and found[57].text == "\n" + sentence(91)


def test_lines_with_one_change_in_the_middle_are_similar(spark):
    lines = [sentence(200 + n, 30)[:n] for n in range(40, 101, 4)]
    texts = [(i, line) for i, line in enumerate(lines)] + [(100 + i, line[: len(line) // 2] + "#" + line[len(line) // 2 + 1 :]) for i, line in enumerate(lines)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: "" if i >= 100 else line for i, line in texts}


def test_rows_with_one_id_lose_no_text(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "a", "x"), (3, "c", "x"), (3, "c", "x"), (None, "d", "x")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, doc string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.doc) for r in found) == [(0, "d", "x"), (1, "a", "x"), (2, "", "x"), (2, "b", "x"), (3, "c", "x"), (3, "c", "x")]


def test_long_documents_keep_their_other_lines(spark):
    lines = [f"{i} {sentence(i, 6)}" for i in range(100_000)]
    found = remove_repeated_lines(spark.createDataFrame([(1, "\n".join(lines[:100])), (2, "\n".join(lines))], "doc_id long, text string"), threshold=1.0)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {1: "\n".join(lines[:100]), 2: "\n".join(lines[100:])}


def test_similar_lines_are_found_among_many_that_share_a_template(spark):
    """Lines of one template, most of them not similar to each other, against a comparison of all pairs."""
    draw = random.Random(3)
    lines = [sentence(300, 12) + " " + sentence(301 + i, 7) for i in range(150)]
    lines += [line[:-9] + "#" + line[-8:] for line in draw.sample(lines, 50)]
    sets = [{line[at : at + 4] for at in range(len(line) - 3)} for line in lines]
    group = [*range(len(lines))]
    for b in range(len(lines)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = remove_repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")).where("n_removed = 0").collect()
    assert len(set(group)) > 100 and {r.doc_id for r in found} == set(group)


def test_copies_of_a_query_are_asked_once_and_not_their_own_neighbours(spark):
    rows = [(0, [4.0]), (0, [4.0]), (1, [3.0]), (2, [2.0]), (3, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, k=2, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 12), (0, 2, 2, 8)]


def test_copies_of_lines_with_few_different_shingles_are_found(spark):
    lines = [mark * size for mark in "-=*#~+._" for size in (70, 300, 1500)]
    found = remove_repeated_lines(spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines))], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 16, 2: 24}


def test_every_pair_of_a_large_band_meets_once(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 3)
    members = spark.createDataFrame([(7, i * 31, 0, i // 2) for i in range(20)], "band long, id long, sketch long, component long")
    expected = [(31 * a, 31 * b) for b in range(20) for a in range(b) if a // 2 != b // 2]
    assert sorted(map(tuple, line_dedup.across(members).collect())) == sorted(expected)


def test_bands_find_short_lines_that_differ_by_one_shingle(spark):
    lines = [sentence(500 + i, 8)[:8] for i in range(400)]
    table = spark.createDataFrame([(2 * i + k, line[: 8 - k]) for i, line in enumerate(lines) for k in (0, 1)], "id long, line string")
    bands = {r.id: set(r.bands) for r in line_dedup.signatures(table).collect()}
    assert sum(bands[2 * i].isdisjoint(bands[2 * i + 1]) for i in range(400)) <= 4


def test_scores_prefer_known_contexts(spark):
    table = spark.createDataFrame([(i, "a b c d a b c d") for i in range(200)] + [(200, "a b c d"), (201, "d c b a"), (202, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(table, F.col("doc_id") < 200).collect()}
    assert found[200].score > found[200].base_score and found[200].score > found[201].score
    assert (found[202].n_tokens, found[202].n_known, found[202].train_tokens) == (1, 1, 1800)


def test_licences_come_from_headers_and_directories(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/b/y.py", "Licensed under the Apache License, Version 2.0."), (4, "c/z.py", None), (5, None, "x")]
    found = {r.doc_id: (r.license, r.found_in) for r in scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "header"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "header"), 4: (None, "none"), 5: (None, "none")}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    made = [remove_repeated_passages(none), remove_repeated_lines(none), near_duplicates(none), compare_with_edits(none), scan_licences(none)]
    made += [score_texts(none, F.lit(True)), pack_documents(none, tokenizer_file()), identify_languages(none, fit_languages(none))]
    made += [nearest_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True))]
    assert all(df.count() == 0 for df in made)
