import random

import numpy as np
from tokenizers import Tokenizer

from league_analytics.llm import byte_bpe
from league_analytics.llm.token_counts import pieces, token_counts

ODD = ["", "a", "x" * 5000, "ab " * 40_000, "<|endoftext|> hi<|endoftext|>", "it's 12x3 　 y", "\n \n  x ", "é\U0001f600՘₏", " " * 999 + "z"]


def _texts():
    chosen = random.Random(4)
    return ODD + ["".join(chosen.choices("theinrsab c'1é\n!", k=chosen.randint(1, 900))) for _ in range(60)]


def test_counts_ids_and_round_trip_equal_the_library(spark, tokenizer_file):
    library, texts = Tokenizer.from_file(tokenizer_file), _texts()
    rows = [(at, text, "taken") for at, text in enumerate(texts)] + [(-1, None, "taken")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    expected = {at: library.encode(text, add_special_tokens=False).ids for at, text in enumerate(texts)} | {-1: []}

    counted = token_counts(docs, tokenizer_file, limit=100).collect()
    assert len(counted) == len(rows)
    for row in counted:
        ids = expected[row.doc_id]
        assert (row.n_tokens, row.over_limit) == (len(ids), len(ids) > 100)
        assert row.n_bytes == len(texts[row.doc_id].encode() if row.doc_id >= 0 else b"")

    decoded = byte_bpe.decode(byte_bpe.encode(docs, tokenizer_file), tokenizer_file).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert row.decoded == (texts[row.doc_id] if row.doc_id >= 0 else "")


def test_scan_and_heap_merge_alike(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        codec, chosen = byte_bpe.Codec(file.read()), random.Random(5)
    for _ in range(200):
        word = bytes(chosen.choices(b"theinrstoa", k=chosen.randint(1, 200)))
        assert codec.scan_merge(word) == codec.heap_merge(word)


def test_pieces_make_up_the_text():
    text = "one two\nthree " * 50
    parts = list(pieces(text, 20))
    assert "".join(parts) == text and len(parts) > 20
    assert list(pieces("x" * 99, 20)) == ["x" * 99]


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs, tokenizer_file).count() == byte_bpe.encode(docs, tokenizer_file).count() == 0


def test_counts_of_long_runs_equal_those_of_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [" " * 1_000_000, "a \n" + "\n" * 700_000 + "b c", "x" * 300_000, "one " * 100_000 + " " * 500_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    found = {row.doc_id: row.n_tokens for row in token_counts(docs, tokenizer_file).collect()}
    assert found == {at: len(library.encode(text, add_special_tokens=False)) for at, text in enumerate(texts)}
