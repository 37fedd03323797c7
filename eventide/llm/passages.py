"""Removal of repeated passages: every byte inside a string of 200 bytes that also starts elsewhere.

Positions of all texts are interleaved into blocks of equal prefixes, and the
blocks are refined round by round, as when sorted shards of suffixes are merged,
until prefixes of 200 bytes decide. A block that holds one position closes at
once, so almost everything leaves after the first round.

What keeps the first rounds small is that a block is represented by its anchor.
The anchor of a 200-byte string is the 64-byte substring with the smallest hash,
which equal strings share. Neighbouring positions mostly have the same anchor
and form a run, some 70 positions long.

1. Anchors that occur once close. They are counted, never gathered.
2. Runs whose whole stretch of text occurs twice are repeated in all positions.
3. Of what remains, at the edges of copies, each distinct stretch hashes its
   200-byte strings one by one.

Texts never move between machines: each task looks up what the rounds found out
about the rows that it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, deal_by_split, own_split, same_splits, split_rows, stored
from eventide.llm.wordhash import BYTE_CODES, mix, powers, rolling, span_hash, text_slices
from eventide.session import ship_package

LENGTH = 200
ANCHOR = 64
#: Single positions are compared in groups of about this many.
GROUP = 1_000_000
_OTHER_CODES = mix(BYTE_CODES)
_LOW = np.uint64(0xFFFFFFFF)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks of that size."""
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(begin, number of positions, anchor hash, hash of the whole stretch) of each run of positions with one anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = rolling(BYTE_CODES[data])
    at = np.arange(len(data) - anchor + 1, dtype=np.uint64)
    grams = mix((sums[anchor:] - sums[:-anchor]) * powers(len(sums), inverse=True)[:len(at)])
    # The position is part of the value, so that among equal hashes the last one wins.
    smallest = _window_minimum((grams & ~_LOW) | (_LOW - at), length - anchor + 1)
    anchors = (_LOW - (smallest & _LOW)).astype(np.int64)
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= text_end
    changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (text_end[1:] != text_end[:-1]) | (inside[1:] != inside[:-1])) + 1
    begin, end = np.concatenate([[0], changes]), np.concatenate([changes, [len(anchors)]])
    begin, end = begin[inside[begin]], end[inside[begin]]
    stretch = mix(span_hash(sums, begin, end + length - 1) + (end - begin).astype(np.uint64))
    return begin, end - begin, grams[anchors[begin]], stretch


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(first row in the split, end row, those rows, bytes, offsets)."""
    seen = 0
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            yield seen + row, seen + end, batch.slice(row, end - row), data, offsets
        seen += len(batch)


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns]


def _find_runs(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = own_split() << 32
        for row, _, _, data, offsets in _slices(batches):
            begin, n, gram, stretch = runs_of(data, offsets, length, anchor)
            text = np.searchsorted(offsets, begin, "right") - 1
            # A place is the position in the text and the length of the run, which is under 256.
            yield pa.record_batch(_longs(gram, stretch, split + row + text, (begin - offsets[text]) * 256 + n),
                                  names=["anchor", "stretch", "doc", "place"])
    return run


def _own_places(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, begin, length) of the runs put aside for this task, by row."""
    table = split_rows(path)
    if table is None:
        return (np.zeros(0, np.int64),) * 3
    doc, place = (table[c].to_numpy() for c in ("doc", "place"))
    order = np.argsort(doc, kind="stable")
    return doc[order] & 0xFFFFFFFF, place[order] >> 8, place[order] & 255


def _hash_positions(length: int, asked: str, groups: int):
    """Hashes of the 200-byte strings of the runs put aside, packed by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, begins, sizes = _own_places(asked)
        for row, end, _, data, offsets in _slices(batches):
            a, b = np.searchsorted(rows, [row, end])
            if a == b:
                continue
            n = sizes[a:b]
            text = np.repeat(rows[a:b] - row, n)
            at = np.repeat(begins[a:b] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            place = offsets[text] + at
            key = mix(span_hash(rolling(BYTE_CODES[data]), place, place + length))
            group = (mix(span_hash(rolling(_OTHER_CODES[data]), place, place + length)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1)) if groups <= len(order) else np.concatenate(
                [[0], np.flatnonzero(np.diff(group[order])) + 1, [len(order)]])
            packed = [(int(group[order[x]]), own_split(), key[order[x:y]].tobytes(), (text + row)[order[x:y]].astype(np.int32).tobytes(),
                       at[order[x:y]].astype(np.int32).tobytes()) for x, y in zip(cuts[:-1], cuts[1:]) if x < y]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed)], ["group", "split", "keys", "row", "at"])
    return run


def _repeated_positions(own: pa.Table) -> pa.Table:
    """Of the packed positions of one group, those whose string occurs at least twice."""
    keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in own["keys"]]
    _, which, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    twice = np.split(n[which] > 1, np.cumsum([len(k) for k in keys])[:-1])
    out = [[np.frombuffer(v.as_buffer(), np.int32)[t].tobytes() for v, t in zip(own[c], twice)] for c in ("row", "at")]
    return pa.table([own["split"], pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary())], names=["split", "row", "at"])


def _cover(length: int, whole: str, single: str, keep_text: bool):
    """Mark covered bytes from both kinds of findings."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, begins, sizes = _own_places(whole)
        table = split_rows(single)
        row_, at_ = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32) if table is not None else np.zeros(0, np.int32)
                     for c in ("row", "at"))
        order = np.argsort(row_, kind="stable")
        row_, at_ = row_[order].astype(np.int64), at_[order].astype(np.int64)
        for row, end, own, data, offsets in _slices(batches):
            starts = np.zeros(len(data) + 1, np.int32)
            a, b = np.searchsorted(rows, [row, end])
            place = offsets[rows[a:b] - row] + begins[a:b]
            np.add.at(starts, place, 1)
            np.add.at(starts, place + sizes[a:b], -1)
            repeated = np.cumsum(starts)[:-1] > 0
            a, b = np.searchsorted(row_, [row, end])
            repeated[offsets[row_[a:b] - row] + at_[a:b]] = True
            seen = np.concatenate([np.zeros(length, np.int64), np.cumsum(repeated)])
            covered = seen[length:] > seen[:-length]
            edge = np.zeros(len(data) + 1, bool)
            edge[1:-1] = covered[1:] != covered[:-1]
            edge[offsets] = True
            out = []
            for i in range(end - row):
                x, y = offsets[i], offsets[i + 1]
                mark, cuts = covered[x:y], np.flatnonzero(edge[x:y + 1])
                first = [int(c) for c in cuts[:-1] if mark[c]] if y > x else []
                last = [int(d) for c, d in zip(cuts[:-1], cuts[1:]) if mark[c]] if y > x else []
                kept = data[x:y][~mark].tobytes()
                out.append((int(y - x), first, last, kept if keep_text else hashlib.sha256(kept).hexdigest()))
            size, first, last, kept = zip(*out)
            yield pa.record_batch([own.column(0), pa.array(size, pa.int64()), pa.array(first, pa.list_(pa.int64())),
                                   pa.array(last, pa.list_(pa.int64())), pa.array(kept, pa.binary() if keep_text else pa.string())],
                                  names=["doc_id", "n_bytes", "starts", "ends", "kept" if keep_text else "kept_sha256"])
    return run


def repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, keep_text: bool = False) -> DataFrame:
    """Bytes of ``docs(doc_id, text)`` covered by a ``length``-byte string that starts at two places or more.

    Texts are UTF-8 bytes; strings never cross texts, may overlap, and are
    judged on the input. Returns one row per row: doc_id, n_bytes, starts and
    ends of the maximal covered spans, and kept_sha256, the digest of the other
    bytes joined, or with ``keep_text`` those bytes themselves as ``kept``. A
    null text is empty; repeated rows are copies of each other; null ids and
    clashing extra columns don't matter. ``docs`` is read several times and must
    give the same rows each time, as a stored table does.
    """
    if not anchor <= length < anchor + 255:
        raise ValueError("the anchor must be shorter than the string, by less than 255 bytes")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with same_splits(docs.sparkSession):
        runs = docs.mapInArrow(_find_runs(length, anchor), "anchor bigint, stretch bigint, doc bigint, place bigint")
        blocks = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("lo"), F.max("stretch").alias("hi")).where("n > 1")
        shared = stored(runs.join(blocks, "anchor").select("anchor", "stretch", "doc", "place", (F.col("lo") < F.col("hi")).alias("mixed")), "shared-runs")
        mixed = shared.where("mixed")
        kinds = stored(mixed.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("one")), "stretches")
        whole = shared.where("not mixed").select("doc", "place").union(
            mixed.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("doc", "place"))
        split = F.shiftright("doc", 32).alias("split")
        whole_path = deal_by_split(whole.select("doc", "place", split), "whole-runs")
        asked_path = deal_by_split(kinds.select("one.*").select("doc", "place", split), "open-runs")
        positions = kinds.agg(F.sum(F.col("one.place").bitwiseAND(F.lit(255)))).first()[0] or 0
        hashed = docs.mapInArrow(_hash_positions(length, asked_path, 1 + positions // GROUP),
                                 "group bigint, split bigint, keys binary, row binary, at binary")
        single_path = deal_by_split(hashed.groupBy("group").applyInArrow(_repeated_positions, "split bigint, row binary, at binary"), "positions")
        result = "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, " + ("kept binary" if keep_text else "kept_sha256 string")
        return stored(docs.mapInArrow(_cover(length, whole_path, single_path, keep_text), result), "passages")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much repeated text was removed, and a digest of what is left."""
    found = repeated_passages(corpus_table(spark, folder, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("bigint").alias("n_spans"), "kept_sha256")
