"""Alignment against the vocabularies' own libraries and a plain search of overlaps."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ticketlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["the ", "a", "b", " ", "  ", "\n", "'s", "é", "ñ", "12", "!", "\t", "漢", "字", "\xa0", "tion", " und", "<|endoftext|>", "</s>",
         "<0x41>", "😀", ".", "ﬁ", "▁", "\x00", "internationalisation", "ich "]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def tokens(text, libraries):
    """(ids, end offsets) of both sides, or None where the joined bytes aren't the text."""
    a, b = libraries
    letters = alignment._byte_letters()
    if not text:
        return None
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = []
    for i in ids_b:
        piece = b.id_to_piece(i)
        bytes_b.append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    ends = lambda parts: [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
    return ids_a, ends(bytes_a), ids_b, ends(bytes_b)


def plain(rows, libraries):
    linked, out = [], []
    for doc_id, text in rows:
        found = tokens(text, libraries)
        if not found:
            linked.append([])
            out.append([doc_id, 0, 0, 0, 0, ""])
            continue
        a, ends_a, b, ends_b = found
        starts_a, starts_b = [0, *ends_a], [0, *ends_b]
        links = [
            (x, y) for i, x in enumerate(a) for j, y in enumerate(b)
            if max(starts_a[i], starts_b[j]) < min(ends_a[i], ends_b[j])
        ]
        groups, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = ([str(x) for x, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append("|".join(",".join(side) for side in sides))
            last = end
        linked.append(links)
        out.append([doc_id, len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()])
    counts = Counter(link for links in linked for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return Counter(
        (*row[:5], sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), row[5])
        for row, links in zip(out, linked)
    )


def test_documents(spark, tmp_path, libraries):
    rng = random.Random(6)
    texts = [None, "", " ", "a", "▁", "plain words", "plain words"]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(250)]
    texts += [" ".join(rng.choice(["straße", "water", "año", "unbelievable", "x9"]) for _ in range(30)) for _ in range(60)]
    rows = list(enumerate(texts)) + [(5, "plain words"), (None, "the end")]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, block int, pairs string")
    df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    want = plain(rows, libraries)
    got = Counter(tuple(r) for r in alignment.document_alignments(spark, str(tmp_path)).collect())
    assert got == want and sum(n for row, n in want.items() if row[1]) > 150


def test_blocks_of_any_size_give_the_same(spark, libraries):
    rng = random.Random(1)
    rows = [(f"id{i}", "".join(rng.choice(PARTS) for _ in range(30))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)
    want = plain(rows, libraries)
    for block_bytes in (1, 500, 1 << 20):
        got = alignment.align_documents(df, alignment.read_vocabularies(), block_bytes)
        assert Counter(map(tuple, got.collect())) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(df, alignment.read_vocabularies()).count() == 0


def test_every_character_is_split_as_by_the_vocabulary_library(libraries):
    pair = alignment.tokenizer_pair(alignment.read_vocabularies())
    letters = [chr(c) for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    texts = [f"ab{c}b {c} 1{c}2 !{c}!  {c}" for c in letters]
    for text, want in zip(texts, libraries[0].encode_batch([" " + t for t in texts], add_special_tokens=False)):
        assert pair.encode(text)[0].tolist() == want.ids, text
