"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

Merges only ever build vocabulary tokens. Two neighbouring bytes that stand together
in no token can therefore never be merged, and the place between them is a certain
cut: the fragments on both sides encode independently, and their ids, put one after
the other, are the ids of the whole text. Fragments are short and repeat, so each
worker keeps the ids of those it has seen in a table of bounded size.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space beyond ASCII, as UTF-8 lead bytes: a run of white space is split by what
#: follows it, so no cut may be made behind such a character.
WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec(dict):
    """Encodes and decodes with one vocabulary; as a dict, maps a fragment to its ids as bytes.

    ``max_fragments`` bounds the fragments kept; when it is reached the table starts anew.
    """

    def __init__(self, path: str, max_fragments: int = 1_000_000):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer

        self.max_fragments = max_fragments
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocab, added = spec["model"]["vocab"], spec.get("added_tokens") or []
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()
                 if token not in {a["content"] for a in added}}
        self.special = [a["content"].encode() for a in added]
        self.tokens = [b""] * (1 + max([*vocab.values(), *(a["id"] for a in added)]))
        for token, i in [*ranks.items(), *((a["content"].encode(), a["id"]) for a in added)]:
            self.tokens[i] = token
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [vocab[a + b] for a, b in merges]
        # Merging by token id is merging by merge order only where both orders agree.
        self.ranked = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={},
        ) if order == sorted(order) else None

        joined = np.zeros((256, 256), bool)
        for token in self.tokens:
            joined[list(token[:-1]), list(token[1:])] = True
        cuts = ~joined
        cuts[:, 0x80:0xC0] = False  # inside a character
        cuts[:0x21] = False         # behind white space, whose run may be split by what follows
        cuts[:, 0x27] = False       # an apostrophe may belong to a run of punctuation or begin an ending
        self.cuts = cuts.ravel()
        narrow = cuts.copy()
        narrow[0x80:] = False
        self.narrow_cuts = narrow.ravel()

    def __missing__(self, fragment: bytes) -> bytes:
        text = fragment.decode("utf-8")
        if self.ranked is None or any(s in fragment for s in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self.ranked.encode_ordinary(text)
        if len(self) >= self.max_fragments:
            self.clear()
        out = np.array(ids, "<u4").tobytes()
        if len(fragment) <= 64:
            self[fragment] = out
        return out

    def fragments(self, raw: bytes) -> list[bytes]:
        """``raw``, cut wherever no merge can reach across."""
        if len(raw) < 2:
            return [raw] if raw else []
        b = np.frombuffer(raw, np.uint8)
        table = self.narrow_cuts if any(s in raw for s in WIDE_SPACE) else self.cuts
        at = (np.flatnonzero(table[b[:-1].astype(np.uint16) * np.uint16(256) + b[1:]]) + 1).tolist()
        return [raw[i:j] for i, j in zip([0, *at], [*at, len(raw)])]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null is an empty text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.fragments((text or "").encode()))), "<u4")

    def decode(self, ids) -> str:
        """The text of ids; bytes that form no character become the replacement character."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The worker's codec for a vocabulary file, kept between batches."""
    return Codec(path)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of number arrays."""
    ends = np.cumsum([0, *(len(p) for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([[], *parts])).cast(kind))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``ids``, the token ids of its whole text.

    Null and empty texts have no ids; repeated rows and null ids are kept as they are.
    Only the two named columns are read, so others may have any name.
    """
    path = vocabulary_path(vocabulary)

    def run(batches):
        c = codec(path)
        for b in batches:
            parts = [c.encode(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), list_array(parts, pa.int32())], ["id", "ids"])

    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = src.schema["id"].dataType.simpleString()
    return src.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """One row per input row: ``id_col``, ``ids_col`` and ``decoded``, the text of the ids (null: empty)."""
    path = vocabulary_path(vocabulary)

    def run(batches):
        c = codec(path)
        for b in batches:
            texts = [c.decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())],
                                             ["id", "ids", "decoded"])

    src = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = src.schema["id"].dataType.simpleString()
    return (src.mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare encoders by."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode_ids(encode_texts(docs)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
