"""Removes byte strings that an earlier document holds too, found with a family of suffix arrays.

Windows of 50 bytes are compared through an anchor: the 16 bytes inside the window with the
smallest hash.  Consecutive windows with one anchor form a run.  The work is dealt out by anchor:

1. Every document sends the hashes of its runs.  A run that an earlier document holds as it is
   is removed.  A window reaches far beyond its anchor on one side at least, so runs that share one
   share the bytes at a fixed distance before or after their anchor too.  Runs that do so with no run
   of another document are done; the other runs are contested.
2. The bytes of contested runs meet by anchor.  Ascending batches of documents get a suffix array
   each, are merge-scanned against the levels of the index, and join it as a new level; two levels
   of one size become one of twice the size.
3. Every document takes out the windows found.

Only documents' own bytes are kept in order; no step needs more than its share of the runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import shuffle_partitions, written

ANCHOR = 16
#: Bytes hashed at once; longer texts are taken in pieces that overlap by a window.
PIECE = 2 ** 21
#: Windows of a new batch of the index.
BATCH = 2 ** 17
#: An anchor with more different runs than this is compared window by window, dealt out by the window's own hash.
CROWDED = 50_000
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9))
_LOW = np.uint64(2 ** 24 - 1)
_RUN = np.dtype([("anchor", "u8"), ("run", "u8"), ("first", "i8"), ("windows", "i8"), ("before", "u2"), ("after", "u2")])


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _A
    h ^= h >> np.uint64(32)
    h += b
    h *= _B
    h ^= h >> np.uint64(29)
    return h


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each place on."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return _mix(eight[:-8], eight[8:])


def runs_of(text: bytes, window: int) -> np.ndarray:
    """The runs of a text: hash of the anchor, hash of the run's bytes, first window and number of windows.

    ``before`` and ``after`` are short hashes of the bytes half a window's rest away from the anchor,
    0 where the run does not reach so far.
    """
    found, half = [], (window - ANCHOR + 1) // 2
    for start in range(0, max(len(text) - window + 1, 0), PIECE):
        grams = _grams(np.frombuffer(text[start:start + PIECE + window - 1], np.uint8))
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)  # of equal anchors the first
        width, covered = window - ANCHOR + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        at = (least & _LOW).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        runs = np.zeros(len(first), _RUN)
        runs["first"], runs["windows"], runs["anchor"] = first + start, np.diff(first, append=len(at)), grams[at[first]]
        end = first + runs["windows"] + window - 1 - ANCHOR
        whole = runs["windows"].astype(np.uint64) * _C
        for back in range(0, 2 * window, ANCHOR):  # these grams cover the run from its end to its start
            whole = _mix(whole, grams[np.maximum(end - back, first)])
        runs["run"] = whole
        for side, place in (("before", at[first] - half), ("after", at[first] + half)):
            inside = (place >= first) & (place <= end)
            runs[side] = np.where(inside, np.maximum(grams[np.where(inside, place, 0)] >> np.uint64(48), np.uint64(1)), np.uint64(0))
        found.append(runs)
    return np.concatenate(found) if found else np.zeros(0, _RUN)


def _rows(schema: str, *columns) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)


def _cut(records: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The records of each key as one binary value; both are ordered by key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    ends = (np.append(starts, len(keys)) * records.dtype.itemsize).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(records).tobytes())
    return keys[starts], pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), data])


def _joined(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _by_byte(records: np.ndarray) -> bytes:
    """The records' first bytes, then their second bytes and so on, which compresses better."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _from_bytes(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


#: Half an anchor's hash is enough: anchors that share it are compared for nothing.
_SENT = np.dtype([("anchor", "u4"), ("run", "u8"), ("doc", "i8"), ("before", "u2"), ("after", "u2")])
_ANSWER = np.dtype([("run", "u8"), ("kind", "u1")])
_PIECE = np.dtype([("place", "i4"), ("windows", "u1")])
REMOVED, CONTESTED, SPLIT = 1, 2, 3


def _to_send(doc: int, text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of a document: their whole anchors, and what the comparison needs."""
    runs = runs_of(text, window)
    runs = runs[np.unique(runs["run"], return_index=True)[1]]
    sent = np.zeros(len(runs), _SENT)
    sent["anchor"], sent["run"], sent["doc"] = runs["anchor"] >> np.uint64(32), runs["run"], doc
    sent["before"], sent["after"] = runs["before"], runs["after"]
    return runs["anchor"], sent


def _compare_runs(sent: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What happens to each run of a shard that is not unique: its document and the answer."""
    sent = sent[np.lexsort((sent["doc"], sent["run"], sent["anchor"]))]
    new_anchor = np.concatenate([[True], sent["anchor"][1:] != sent["anchor"][:-1]])
    new_run = new_anchor | np.concatenate([[True], sent["run"][1:] != sent["run"][:-1]])
    run, starts = np.cumsum(new_run) - 1, np.flatnonzero(new_anchor[new_run])
    runs = sent[new_run]  # each with the first document that holds it
    near = np.isin(runs["anchor"], common >> np.uint64(32))
    everywhere = near.copy()
    for side in ("before", "after"):
        order = np.lexsort((runs[side], runs["anchor"]))
        alike = runs[order]
        groups = np.flatnonzero(np.concatenate([[True], (alike["anchor"][1:] != alike["anchor"][:-1]) | (alike[side][1:] != alike[side][:-1])]))
        shared = np.minimum.reduceat(alike["doc"], groups) < np.maximum.reduceat(alike["doc"], groups)
        near[order] |= np.repeat(shared, np.diff(groups, append=len(alike))) & (alike[side] > 0)
    crowded = np.repeat(np.add.reduceat(near.astype(np.int64), starts) > CROWDED, np.diff(starts, append=len(runs)))
    answer = np.where(near, np.where(crowded | everywhere, SPLIT, CONTESTED), 0)
    kinds = np.where(sent["doc"] > runs["doc"][run], REMOVED, answer[run])
    order = np.flatnonzero(kinds)
    answers = np.zeros(len(order), _ANSWER)
    answers["run"], answers["kind"] = sent["run"][order], kinds[order]
    return sent["doc"][order], answers


class SuffixLevels:
    """An index of documents that come in ascending order: sorted suffixes, in levels of growing size."""

    def __init__(self, window: int):
        self.kind, self.levels = f"S{window}", []

    def add(self, text: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which of the suffixes at ``starts`` begin with a window that a document with a smaller id holds."""
        window = int(self.kind[1:])
        suffixes = np.ndarray(len(text) - window + 1, self.kind, text, strides=(1,))[starts]
        order = np.argsort(suffixes, kind="stable")
        suffixes, sorted_docs = suffixes[order], docs[order]
        new = np.concatenate([[True], suffixes[1:] != suffixes[:-1]])
        groups = np.flatnonzero(new)
        distinct, own_first = suffixes[groups], sorted_docs[groups]
        first = own_first.copy()
        for known, known_first in self.levels:
            at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            first = np.where(known[at] == distinct, np.minimum(first, known_first[at]), first)
        found = np.zeros(len(starts), bool)
        found[order] = first[np.cumsum(new) - 1] < sorted_docs
        self.levels.append((distinct, first))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            self._merge()
        return found

    def _merge(self) -> None:
        (old, old_first), (new, new_first) = self.levels[-2:]
        both, first = np.concatenate([old, new]), np.concatenate([old_first, new_first])
        order = np.argsort(both, kind="stable")  # finds the two sorted parts and merges them
        both, first = both[order], first[order]
        starts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
        self.levels[-2:] = [(both[starts], np.minimum.reduceat(first, starts))]


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Takes out each byte covered by a window that also starts in a document with a smaller id.

    Texts count as UTF-8 bytes; windows (of 32 to 64 bytes) are judged on the input and never cross
    documents.  Returns for each row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes.  Null and empty texts have no bytes.  Rows that repeat an id
    count as one document, so they take nothing from each other; rows with a null id are left whole.
    """
    partitions = shuffle_partitions(docs)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    named = texts.filter("doc is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs_of(text, window)["anchor"]) for text in batch["text"].to_pylist()]
            if found:
                yield _rows("anchor long", np.concatenate(found).view(np.int64))

    # An anchor that would take a quarter of a task's share by itself has its runs dealt out by their own
    # hash.  They are looked for in one of 32 documents; which are found changes the way, not the result.
    counts = written(named.filter(F.pmod(F.xxhash64("doc"), F.lit(32)) == 0).mapInArrow(anchors, "anchor long")
                     .groupBy("anchor").count(), "anchor-counts")
    least = max(20, (counts.agg(F.sum("count")).first()[0] or 0) // (4 * partitions))
    common = np.array([r["anchor"] for r in counts.filter(F.col("count") >= least).collect()], np.int64).view(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sorted_out() -> pa.RecordBatch:
            keys, sent = (np.concatenate(c) for c in zip(*waiting))
            keys = np.where(np.isin(sent["anchor"], common >> np.uint64(32)), sent["run"], keys)
            shard = (keys >> np.uint64(24)) % np.uint64(partitions)
            order = np.argsort(shard.astype(np.int32), kind="stable")
            sent, shard = sent[order], shard[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(shard, prepend=-1))
            return _rows("shard long, runs binary", shard[starts], [*map(_by_byte, np.split(sent, starts[1:]))])

        waiting, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                anchors, sent = _to_send(doc, text.as_py(), window)
                waiting.append((anchors, sent))
                size += len(sent)
                if size > 2 ** 19:
                    yield sorted_out()
                    waiting, size = [], 0
        if size:
            yield sorted_out()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_from_bytes(x, _SENT) for batch in batches for x in batch["runs"].to_pylist()]
        if parts:
            sent = np.concatenate(parts)
            parts.clear()
            doc, answers = _compare_runs(sent, common)
            yield _rows("doc long, answers binary", doc, _cut(answers, np.arange(len(doc)))[1])

    answers = written(named.mapInArrow(send, "shard long, runs binary").repartition(partitions, "shard")
                      .mapInArrow(compare, "doc long, answers binary"), "run-answers")
    by_doc = answers.groupBy("doc").agg(F.collect_list("answers").alias("answers"))

    shards = 4 * partitions

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, told in zip(batch["doc"].to_pylist(), batch["text"], batch["answers"].to_pylist()):
                told = _joined(told, _ANSWER)
                told = told[told["kind"] != REMOVED]
                if not len(told):
                    continue
                runs = runs_of(text := text.as_py(), window)
                runs = runs[np.unique(runs["run"], return_index=True)[1]]
                whole = runs[np.isin(runs["run"], told["run"][told["kind"] == CONTESTED])]
                pieces = [text[s:e] for s, e in zip(whole["first"].tolist(), (whole["first"] + whole["windows"] + window - 1).tolist())]
                found.append((whole["anchor"], np.full(len(whole), doc), whole["run"], np.zeros(len(whole), np.int64), whole["windows"], pieces))
                single = runs[np.isin(runs["run"], told["run"][told["kind"] == SPLIT])]
                if len(single):
                    at = np.concatenate([*map(np.arange, single["windows"])])
                    single = np.repeat(single, single["windows"])
                    bytes_of = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), window)[single["first"] + at]
                    eights = np.ascontiguousarray(np.hstack([bytes_of[:, :window // 8 * 8], bytes_of[:, -8:]])).view(np.uint64)
                    own = np.zeros(len(single), np.uint64)
                    for eight in eights.T:
                        own = _mix(own, eight)
                    found.append((own, np.full(len(single), doc), single["run"], at, np.ones(len(single), np.int64), [bytes(b) for b in bytes_of]))
            if found:
                key, doc, run, at, windows = (np.concatenate(c) for c in list(zip(*found))[:5])
                yield _rows("shard long, doc long, run long, at int, windows int, bytes binary",
                            ((key >> np.uint64(24)) % np.uint64(shards)).astype(np.int64), doc, run.view(np.int64), at, windows,
                            [piece for *_, pieces in found for piece in pieces])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, waiting, size = SuffixLevels(window), [], 0

        def added(batch: pa.Table) -> pa.RecordBatch:
            windows = batch["windows"].to_numpy().astype(np.int64)
            ends = np.cumsum(windows + window - 1)
            part = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = np.repeat(ends - windows - window + 1, windows) + place
            text = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
            found = index.add(text, starts, batch["doc"].to_numpy()[part])
            bits = np.uint64(1) << (place + batch["at"].to_numpy()[part]).astype(np.uint64)
            masks = np.bitwise_or.reduceat(np.where(found, bits, np.uint64(0)), np.cumsum(windows) - windows)
            hit = np.flatnonzero(masks)
            return _rows("doc long, run long, windows long", batch["doc"].to_numpy()[hit], batch["run"].to_numpy()[hit], masks[hit].view(np.int64))

        for batch in batches:
            waiting.append(batch)
            size += int(np.sum(batch["windows"].to_numpy()))
            if size >= BATCH:
                yield added(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            yield added(pa.Table.from_batches(waiting))

    contested = (named.join(by_doc, "doc").mapInArrow(cut_out, "shard long, doc long, run long, at int, windows int, bytes binary")
                 .repartition(shards, "shard").sortWithinPartitions("doc")
                 .mapInArrow(scan, "doc long, run long, windows long"))
    partly = contested.groupBy("doc").agg(F.collect_list(F.struct("run", "windows")).alias("partly"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, told, partly in zip(*(batch[c] for c in ("doc", "text", "answers", "partly"))):
                text, told, partly = text.as_py(), _joined(told.as_py() or (), _ANSWER), partly.as_py() or ()
                removed = told["run"][told["kind"] == REMOVED]
                covered = np.zeros(len(text) + 1, np.int32)
                if len(removed) or partly:
                    runs = runs_of(text, window)
                    gone = runs[np.isin(runs["run"], removed)]
                    np.add.at(covered, gone["first"], 1)
                    np.add.at(covered, gone["first"] + gone["windows"] + window - 1, -1)
                    masks: dict[int, int] = {}
                    for part in partly:
                        masks[part["run"]] = masks.get(part["run"], 0) | part["windows"] % 2 ** 64
                    keys = np.array(list(masks), np.int64).view(np.uint64)
                    for run in runs[np.isin(runs["run"], keys)] if masks else ():
                        mask = masks[int(run["run"].view(np.int64))]
                        starts = run["first"] + np.array([i for i in range(64) if mask >> i & 1])
                        covered[starts] += 1
                        covered[starts + window] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc.as_py(), len(text), len(text) - len(kept), spans, kept))
            yield _rows("doc long, n_bytes long, n_removed long, n_spans long, kept binary", *(zip(*rows) if rows else [()] * 5))

    left = (named.join(by_doc, "doc", "left").join(partly, "doc", "left")
            .mapInArrow(take_out, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"))
    unnamed = texts.filter("doc is null").select("doc", F.octet_length("text").cast("long"), F.lit(0).cast("long"),
                                                 F.lit(0).cast("long"), "text")
    return left.union(unnamed).withColumnRenamed("doc", id_col)
