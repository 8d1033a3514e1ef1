"""Tree encoding equals encoding in one piece, and decoding restores the bytes."""

import hashlib
import random
import struct

from ticketlake.llm.bpe import TreeCodec, decode_ids, encode_texts, read_ranks

PARTS = ["a", "b", " ", "  ", "\n", "'s", "'re", "'", "l", "é", "1", "22", "!", "\t", "漢", "字", "\x1c", "\xa0", " the", "  \n", "😀", "."]


def test_any_leaf_size_gives_the_same_ids():
    rng = random.Random(3)
    whole = TreeCodec(read_ranks(), leaf_chars=10**9)
    for leaf in (1, 3, 8):
        tree = TreeCodec(read_ranks(), leaf_chars=leaf)
        for _ in range(1500):
            text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(50)))
            ids = tree.encode(text)
            assert ids == whole.encode(text), text
            assert tree.decode(ids) == text.encode()


def test_long_runs_without_a_stable_place():
    tree, whole = TreeCodec(read_ranks(), leaf_chars=64), TreeCodec(read_ranks(), leaf_chars=10**9)
    for text in ("ab" * 5000, " " * 9000, "x" * 4000 + " " + "漢字" * 3000):
        assert tree.encode(text) == whole.encode(text)


def test_columns_and_odd_rows(spark):
    ranks = read_ranks()
    rows = [(1, "Hello  world's end\n", "kept"), (2, None, None), (None, "", "x"), (1, "Hello  world's end\n", "kept"), (5, "lo ng " * 30000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = decode_ids(encode_texts(df, ranks), ranks).collect()
    assert len(got) == 5 and got[0].asDict().keys() == {"doc_id", "text", "token_ids", "decoded"}
    codec = TreeCodec(ranks)
    for r in got:
        want = codec.encode(r.text or "")
        assert bytes(r.token_ids) == struct.pack(f"<{len(want)}I", *want)
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256((r.text or "").encode()).digest()
    assert decode_ids(encode_texts(df.limit(0), ranks), ranks).count() == 0
