"""Token alignment against whole-text tokenization and a byte-by-byte comparison."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from podium.llm.token_alignment import align_tokens, read_tokenizers

# Made-up texts with what tokenizers treat in ways of their own.
ODD = ["a é漢漢字 <s> x", "  two  spaces\t\n ", "ﬁ ½  x", "", None, "<|endoftext|> it's </s>", "\r\n a\x00b", "don't 1234567 !!!\n\nEnd. Next one   x", "▁ a▁b", " lead", "trail ", "é 👩‍👩‍👧"]


def plain(texts):
    """Everything from the tokens of whole texts, one byte at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(n): n for n in shown} | {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in shown)}
    found = []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append((0, 0, [], []))
            continue
        of_a = [n for n, t in enumerate(bytes_a) for _ in t]
        of_b = [n for n, t in enumerate(bytes_b) for _ in t]
        links = sorted(set(zip(of_a, of_b)))
        cuts = [k + 1 for k in range(len(whole)) if k + 1 == len(whole) or (of_a[k] != of_a[k + 1] and of_b[k] != of_b[k + 1])]
        groups = [(sorted({*of_a[s:e]}), sorted({*of_b[s:e]})) for s, e in zip([0, *cuts], cuts)]
        texts_of = [",".join(str(ids_a[n]) for n in x) + "|" + ",".join(str(ids_b[n]) for n in y) for x, y in groups]
        found.append((len(ids_a), len(ids_b), texts_of, [(ids_a[x], ids_b[y]) for x, y in links]))
    counts = Counter(pair for *_, links in found for pair in links)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return [
        (n_a, n_b, len(g), len(p), sum(counts[x] == most[x[1]] for x in p), sum(counts[x] for x in p), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for n_a, n_b, g, p in found
    ]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def test_alignment_matches_whole_texts(spark, files):
    draw = random.Random(1)
    texts = ODD + [" ".join(draw.choice(["the", "tion.", "naïve", "über-x", "漢字", "a\nb", "42", "", "word,"]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[-1], "long " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    rows = sorted(map(tuple, align_tokens(docs, *files).collect()))
    assert [r[1:] for r in rows] == plain(texts)


def test_an_empty_table_has_no_alignments(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
