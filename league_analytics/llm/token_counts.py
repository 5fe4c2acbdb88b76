"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.byte_alphabet import token_bytes

# Characters of a long text that are encoded in one call.
PIECE_CHARS = 1 << 16
# Characters beyond which a piece counts as one without a safe cut.
UNCUT_CHARS = 2 * PIECE_CHARS
# Every pattern that splits text for byte-level BPE starts a new word where
# white space follows a letter or digit, so a cut there changes no token.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])(?=[ \n])")

# How byte-level BPE cuts a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens) of every row of ``docs``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; the counts are those of the library,
    without begin or end tokens, truncation or padding.  A null text counts
    as empty: no bytes, no tokens.  Repeated rows stay, and other columns
    are not read.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    kind = os.path.splitext(tokenizer_file)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _counter(kind, content)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                n_tokens = pa.array(lengths(texts(part)), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("key"), n_bytes, n_tokens], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where no
    token can span the cut; a text without such a place stays whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def _counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """The function that counts the tokens of each of a list of texts."""
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)]
    if _is_plain_byte_bpe(spec := json.loads(content)):
        return _byte_bpe_counter(spec, content)
    return _library_counter(content)


def _library_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda batch: [len(found) for found in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Whether a rank table alone describes the tokenizer."""
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut["add_prefix_space"]
        and not spec["normalizer"]
        and not any(token[flag] for token in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        and not any(model.get(option) for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )


def _byte_bpe_counter(spec: dict, content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts with tiktoken, which gives the same tokens from the same
    vocabulary in about a third of the time.  It cannot take very long runs
    of white space; pieces that have no safe cut, as these, are left to the
    tokenizers library."""
    import tiktoken

    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {token_bytes(token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    library = functools.cache(lambda: _library_counter(content))
    encoding = tiktoken.Encoding("counts", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def lengths(batch: list[str]) -> list[int]:
        parts = [(row, piece) for row, text in enumerate(batch) for piece in pieces(text)]
        counts = [0] * len(batch)
        if uncut := [part for part in parts if len(part[1]) > UNCUT_CHARS]:
            for (row, _), length in zip(uncut, library()([piece for _, piece in uncut]), strict=True):
                counts[row] += length
            parts = [part for part in parts if len(part[1]) <= UNCUT_CHARS]
        found = encoding.encode_batch([piece for _, piece in parts], num_threads=1, allowed_special="all")
        for (row, _), ids in zip(parts, found, strict=True):
            counts[row] += len(ids)
        return counts

    return lengths
