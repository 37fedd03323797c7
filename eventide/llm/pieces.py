"""SentencePiece encoding and decoding with documents cut into chunks.

The best segmentation of a text is a longest path, so it can be found piecewise
in the max-plus algebra. A text is cut into chunks at fixed places. The state at
a cut is how far the piece across it reaches; each chunk gives a matrix of best
scores from every state at its beginning to every state at its end. The matrices
combine associatively, the best states follow, and every chunk then has its
tokens on its own. Where no piece of the vocabulary can lie across a place, as
before every space, there is only one state, and the matrix is a single number.

Chunks of very long texts are encoded by different tasks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table
from eventide.session import ship_package

MODEL = "piece_bpe_32k.model"
CHUNK = 4096
#: Texts above this many characters are spread over tasks, so many characters to a row.
SPREAD = 16 * CHUNK
Paths = dict[tuple[int, int], tuple[float, list[int]]]


class Pieces:
    """A vocabulary file with log weights for its pieces.

    Files that list pieces in order of merging, without weights, get weights by
    Zipf's law over that order.
    """

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return Pieces, (self.model,)

    @cached_property
    def _loaded(self):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as formats

        proto = formats.ModelProto()
        proto.ParseFromString(self.model)
        usable = [p for p in proto.pieces if p.type == 1]
        if proto.trainer_spec.model_type != 1:
            proto.trainer_spec.model_type = 1
            total = math.log(sum(1 / (rank + 2.7) for rank in range(len(usable))))
            for rank, p in enumerate(usable):
                p.score = -math.log(rank + 2.7) - total
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        scores = np.array([p.score for p in proto.pieces])
        # A character outside the vocabulary is spelled in bytes and costs this much, charged to its first byte.
        unknown = min(p.score for p in usable) - 10
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        for value, i in byte_ids.items():
            scores[i] = 0.0 if 128 <= value < 192 else unknown
        texts = [p.piece.replace("▁", " ") for p in usable]
        inner = {t[i:i + 2] for t in texts for i in range(len(t) - 1)}
        return (SentencePieceProcessor(model_proto=proto.SerializeToString()), scores, inner, max(map(len, texts)),
                [byte_ids[b] for b in "▁".encode()])

    def states(self, text: str, at: int) -> list[int]:
        """Distances from ``at`` to the places where the first piece boundary from there on can be."""
        _, _, inner, longest, _ = self._loaded
        if at <= 0 or at >= len(text):
            return [0]
        for k in range(longest):
            if at + k >= len(text) or text[at + k - 1:at + k + 1] not in inner:
                return [k]
        return list(range(longest))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of short texts. A literal space mark is spelled in bytes, or it would read back as a space."""
        processor, _, _, _, mark = self._loaded
        if not any("▁" in t for t in texts):
            return processor.encode(texts, num_threads=1)
        split = [t.split("▁") for t in texts]
        parts = iter(processor.encode([p for s in split for p in s], num_threads=1))
        return [reduce(lambda a, b: a + mark + b, [next(parts) for _ in s]) for s in split]

    def decode(self, tokens: list[list[int]]) -> list[str]:
        return self._loaded[0].decode(tokens) if tokens else []

    def transfers(self, texts: list[tuple[str, int, int]], chunk: int = CHUNK) -> list[list[Paths]]:
        """For each (text, begin, end), the best paths through each chunk of its characters begin to end.

        The text may go on before begin and after end, as context. Paths are by
        (state at the chunk's beginning, state at its end): score and tokens.
        """
        asked, shape = [], []
        for text, begin, end in texts:
            cuts = [*range(begin, max(end, begin + 1), chunk), end]
            states = [self.states(text, c) for c in cuts]
            shape.append([[(i, j) for i in states[k] for j in states[k + 1]] for k in range(len(cuts) - 1)])
            asked += [text[cuts[k] + i:cuts[k + 1] + j] for k, pairs in enumerate(shape[-1]) for i, j in pairs]
        tokens, scores = iter(self.encode(asked)), self._loaded[1]

        def path(single: bool) -> tuple[float, list[int]]:
            own = next(tokens)
            return (0.0 if single else float(scores[own].sum()) if own else 0.0), own

        return [[{pair: path(len(pairs) == 1) for pair in pairs} for pairs in chunks] for chunks in shape]


def combine(a: Paths, b: Paths) -> Paths:
    """Max-plus product of two matrices whose entries carry what they are made of."""
    out: Paths = {}
    for (i, j), (score, made) in a.items():
        for (k, end), (more, rest) in b.items():
            if j == k and ((i, end) not in out or score + more > out[i, end][0]):
                out[i, end] = (score + more, made + rest)
    return out


def best_tokens(chunks: list[Paths]) -> list[int]:
    """Tokens of the best path through all chunks of a text."""
    if all(len(c) == 1 for c in chunks):
        return [t for c in chunks for _, own in c.values() for t in own]
    # First over states only: the matrices' entries carry the pairs of states that they pass.
    routes = _product([{pair: (score, [pair]) for pair, (score, _) in c.items()} for c in chunks])
    _, route = max(routes.values(), key=lambda p: p[0])
    return [t for c, pair in zip(chunks, route) for t in c[pair][1]]


def _product(chunks: list[Paths]) -> Paths:
    """The product in pairs, so that no intermediate path is copied more than a logarithmic number of times."""
    while len(chunks) > 1:
        chunks = [combine(*chunks[i:i + 2]) if i + 1 < len(chunks) else chunks[i] for i in range(0, len(chunks), 2)]
    return chunks[0]


def load_pieces(path: str | None = None) -> Pieces:
    """The vocabulary at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return Pieces(file.read())


def _array(tokens: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0] + [len(t) for t in tokens]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.array(t, np.int32) for t in tokens])
                                                             if tokens else np.zeros(0, np.int32)))


def _groups(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    own, total = [], 0
    for text in texts:
        own.append(text)
        total += len(text)
        if total >= size:
            yield own
            own, total = [], 0
    if own:
        yield own


def encode_documents(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK, spread: int = SPREAD) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text)``: doc_id and token_ids.

    Whole texts are encoded; a null or empty text has no tokens. Repeated rows
    and null ids are kept as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pieces)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column(1).to_pylist()):
                found = shared.value.transfers([(t, 0, len(t)) for t in texts], chunk)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), _array([best_tokens(c) for c in found])],
                                      names=["doc_id", "token_ids"])
                at += len(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part, begin in enumerate(range(0, len(text), spread)):
                    before, end = min(begin, 1), min(begin + spread, len(text))
                    # One character before and two vocabulary pieces after, so that both neighbours see the same states.
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc_id, "part": part, "text": text[begin - before:end + 64],
                        "begin": before, "end": end - begin + before}], schema=parts_schema)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                chunks = shared.value.transfers([(r["text"], r["begin"], r["end"])], chunk)[0]
                found = [(r["row"], r["doc_id"], r["part"] * (spread // chunk + 1) + n, *pair, score, tokens)
                         for n, c in enumerate(chunks) for pair, (score, tokens) in c.items()]
                *plain, tokens = zip(*found)
                yield pa.record_batch([*map(pa.array, map(list, plain[:1])), pa.array(plain[1], pa.int64()),
                                       *map(pa.array, map(list, plain[2:])), _array(list(tokens))],
                                      names=["row", "doc_id", "n", "enter", "leave", "score", "tokens"])

    def join_parts(own: pd.DataFrame) -> pd.DataFrame:
        chunks: dict[int, Paths] = {}
        for r in own.sort_values("n").itertuples():
            chunks.setdefault(r.n, {})[r.enter, r.leave] = (r.score, list(r.tokens))
        return pd.DataFrame({"doc_id": own["doc_id"].iloc[:1], "token_ids": [best_tokens(list(chunks.values()))]})

    parts_schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                              ("begin", pa.int64()), ("end", pa.int64())])
    result = "doc_id bigint, token_ids array<int>"
    long = (rows.withColumn("row", F.monotonically_increasing_id()).where(F.length("text") > spread).select("row", "doc_id", "text")
            .mapInArrow(cut, "row bigint, doc_id bigint, part bigint, text string, begin bigint, end bigint")
            .repartition("row", "part")
            .mapInArrow(encode_parts, "row bigint, doc_id bigint, n bigint, enter bigint, leave bigint, score double, tokens array<int>"))
    return (rows.where(F.length("text") <= spread).mapInArrow(whole, result)
            .union(long.groupBy("row").applyInPandas(join_parts, result)))


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """The texts of ``encoded(doc_id, token_ids)``: doc_id, token_ids and text; null tokens read as none."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                own = batch.slice(at, 256)
                texts = shared.value.decode([t or [] for t in own.column(1).to_pylist()])
                yield pa.record_batch([*own.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids array<int>, text string")


def tokenized(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Tokens per document with a digest of the text that they decode to: doc_id, n_tokens, token_ids, text_sha256."""
    read = decode_documents(encode_documents(docs, pieces), pieces)
    return read.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", F.sha2("text", 256).alias("text_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded, and decoded again for their digest."""
    return tokenized(corpus_table(spark, folder, "documents"), load_pieces())
