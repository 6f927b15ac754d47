"""Strings of 400 bytes that occur more than once in a corpus, and texts without them.

Like a difference-cover suffix sort it samples positions, names them and places all others relative to them, but it
compares hashes of a fixed length and never ranks whole suffixes. Equal strings must
have sampled positions at the same places, so positions are sampled by their content: those whose
next bytes hash to a multiple of a constant. The steps are

1. name every sampled position by the bytes that follow it, and sort the names over the whole corpus;
   a repeated string can only hold names that are repeated themselves;
2. name whole strings from there: every remaining position is sorted under the next sampled position's
   name, by the hash of its 400 bytes;
3. compare neighbours in that order: equal ones are repeated strings, and their bytes are removed.
   A name that very many documents share is compared in parts, and then the distinct strings of its
   parts with each other, so that no task holds them all.

Names are hashes rather than ranks. Equality is all that is asked of the order, and hashes need no
renumbering between the steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.common import in_chunks, probably_in, row_key, stored, surely_not_in, table, text_or_empty
from lakeload.llm.shingles import BytePolynomial, mixed

STRING_BYTES = 400
# A sampled position is named by this many bytes, of which the first ones decide the sampling.
NAME_BYTES = 80
_SAMPLE_BYTES = 16
_ONE_IN = np.uint64(48)
_CHUNK_BYTES = 1 << 20
# Strings under a name that occurs more often are compared in parts of about this many documents.
CROWD = 1024


def packed_hashes(hashes: np.ndarray, crowded: bool) -> bytes:
    """The first six bytes of each hash, enough among few strings that share a name already; all eight under a crowded name."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 if crowded else 6].tobytes()


def unpacked_hashes(data: bytes, crowded: bool) -> np.ndarray:
    width = 8 if crowded else 6
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return padded.view("<u8").ravel()


class SampledText:
    """Sampled positions and string hashes of one text."""

    def __init__(self, data: bytes):
        self.size = len(data)
        self.hashes = BytePolynomial(np.frombuffer(data, np.uint8))
        candidates = np.arange(max(self.size - NAME_BYTES + 1, 0))
        self.samples = np.flatnonzero(mixed(self.hashes.of(candidates, _SAMPLE_BYTES)) % _ONE_IN == 0)
        self.starts = np.arange(max(self.size - STRING_BYTES + 1, 0))
        # For every string the number of the first sampled position in it; its name must fit as well.
        self.next_sample = np.searchsorted(self.samples, self.starts)
        after = np.r_[self.samples, self.size + STRING_BYTES][self.next_sample]
        self.without_sample = after > self.starts + STRING_BYTES - NAME_BYTES

    def whole_names(self) -> tuple[np.ndarray, np.ndarray]:
        """Strings without a sampled position, mostly in monotonous text, are named as a whole."""
        alone = self.starts[self.without_sample]
        return alone, mixed(self.hashes.of(alone, STRING_BYTES) + np.uint64(1))

    def names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions, names and their times. Equal strings named as a whole come once, at ``-1 - start`` of the first."""
        alone, whole = self.whole_names()
        whole, first, times = np.unique(whole, return_index=True, return_counts=True)
        names = np.r_[mixed(self.hashes.of(self.samples, NAME_BYTES)), whole]
        return np.r_[self.samples, -1 - alone[first]], names, np.r_[np.ones(len(self.samples), np.int64), times]

    def repeated_wholes(self, repeated: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last start of each run of repeated strings that are named as a whole."""
        alone, whole = self.whole_names()
        starts = alone[np.isin(whole, whole[np.isin(alone, -1 - repeated)])]
        if len(starts):
            cuts = np.flatnonzero(np.r_[True, np.diff(starts) > 1])
            yield from zip(starts[cuts].tolist(), starts[np.r_[cuts[1:] - 1, len(starts) - 1]].tolist(), strict=True)

    def strings_by_sample(self, repeated: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Strings that hold only repeated names: for each run under one sampled position that position, its name, the first start and the hashes."""
        is_repeated = np.isin(self.samples, repeated)
        unique = np.r_[self.samples[~is_repeated], self.size + STRING_BYTES]
        possible = unique[np.searchsorted(unique, self.starts)] > self.starts + STRING_BYTES - NAME_BYTES
        starts = self.starts[possible & ~self.without_sample]
        if len(starts):
            sample = self.next_sample[starts]
            names = mixed(self.hashes.of(self.samples[sample], NAME_BYTES)).view(np.int64)
            hashes = mixed(self.hashes.of(starts, STRING_BYTES))
            cuts = np.flatnonzero(np.r_[True, (np.diff(sample) != 0) | (np.diff(starts) != 1)])
            for a, b in zip(cuts, [*cuts[1:], len(starts)], strict=True):
                yield int(self.samples[sample[a]]), int(names[a]), int(starts[a]), hashes[a:b]


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
        docs = batch.column("doc").to_numpy()
        for a, b in in_chunks([len(x) for x in encoded], _CHUNK_BYTES):
            named = [SampledText(x).names() for x in encoded[a:b]]
            positions, names, times = (np.concatenate(x) for x in zip(*named, strict=True))
            owner = np.repeat(docs[a:b], [len(n[0]) for n in named])
            columns = [pa.array(x) for x in (owner, positions, names.view(np.int64), times)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "at", "name", "times"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64()) for c in ("name", "part", "doc", "start", "last")] + [("hashes", pa.binary())])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = SampledText(row["text"].encode("utf-8", "surrogatepass"))
            repeated = np.array(row["repeated"], np.int64)
            parts = {c["at"]: row["doc"] % -(-c["times"] // CROWD) for c in row["crowded"]}
            for sample, name, start, hashes in text.strings_by_sample(repeated):
                part = parts.get(sample)
                rows.append({"name": name, "part": part, "doc": row["doc"], "start": start, "hashes": packed_hashes(hashes, part is not None)})
            # Known to be repeated already: passed on without hashes, under a name that spreads them.
            for start, last in text.repeated_wholes(repeated):
                rows.append({"name": row["doc"], "doc": row["doc"], "start": start, "last": last, "hashes": b""})
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)


def _repeated_runs(rows: pa.Table) -> pa.RecordBatch:
    """First and last repeated string of each run, among runs of complete names or parts of names.

    Under a name that comes in parts, every distinct string is also returned once with its
    hash as ``string``, to be compared with those of the other parts.
    """
    doc, start, name = (rows[c].to_numpy() for c in ("doc", "start", "name"))
    crowded = rows["part"].is_valid().to_numpy()
    unpacked = [unpacked_hashes(p, c) for p, c in zip(rows["hashes"].to_pylist(), crowded, strict=True)]
    sizes = np.array([len(u) for u in unpacked])
    strings = np.concatenate(unpacked) ^ np.repeat(mixed(name.view(np.uint64)), sizes)
    distinct, one, which, times = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
    run_of = np.repeat(np.arange(len(sizes)), sizes)
    at = start[run_of] + np.arange(len(strings)) - (sizes.cumsum() - sizes)[run_of]
    hits = np.flatnonzero(times[which] > 1)
    runs, first = np.unique(run_of[hits], return_index=True)
    last = np.r_[first[1:], len(hits)][: len(first)] - 1
    known = rows.filter(rows["last"].is_valid())
    in_parts = crowded[run_of[one]]
    one, distinct = one[in_parts], distinct[in_parts].view(np.int64)
    columns = [
        pa.array(np.r_[doc[runs], known["doc"].to_numpy(), doc[run_of[one]]], pa.int64()),
        pa.array(np.r_[at[hits[first]], known["start"].to_numpy(), at[one]], pa.int64()),
        pa.array(np.r_[at[hits[last]], known["last"].to_numpy(), at[one]], pa.int64()),
        pa.concat_arrays([pa.nulls(len(runs) + len(known), pa.int64()), pa.array(distinct, pa.int64())]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc", "first", "last", "string"])


def _equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the strings under each name, or part of a name; rows come sorted by both."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        if len(rows):
            names, parts = rows["name"].to_numpy(), rows["part"].fill_null(-1).to_numpy()
            complete = int(np.flatnonzero((names == names[-1]) & (parts == parts[-1]))[0])
            if complete:
                yield _repeated_runs(rows.slice(0, complete))
            waiting = rows.slice(complete)
    if waiting is not None:
        yield _repeated_runs(waiting)


def without_spans(data: bytes, starts: Sequence[int], ends: Sequence[int]) -> tuple[bytes, int]:
    """``data`` without the bytes covered by any span, and the number of runs removed."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, np.array(starts, int), 1)
    np.add.at(edge, np.array(ends, int), -1)
    covered = edge.cumsum()[:-1] > 0
    return np.frombuffer(data, np.uint8)[~covered].tobytes(), int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = row["text"].encode("utf-8", "surrogatepass")
            kept, n_spans = without_spans(data, [s["first"] for s in row["spans"]], [s["last"] + STRING_BYTES for s in row["spans"]])
            rows.append({"doc": row["doc"], "n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, schema)


def texts_without_repeats(docs: DataFrame) -> DataFrame:
    """Texts (as ``doc``, the :func:`row_key`, and UTF-8 bytes ``kept``) from which repeated strings were removed.

    Every byte covered by a 400-byte string that starts anywhere else too, in the same text or another, is
    removed. Only texts that lose something are returned, with ``n_removed`` and ``n_spans``.
    Rows repeated as a whole repeat each other's strings and come out once. Texts under 400 bytes, empty
    and null ones lose nothing.
    """
    long = docs.select(row_key().alias("doc"), "text").where(F.octet_length("text") >= STRING_BYTES)
    named = long.mapInArrow(_name, "doc bigint, at bigint, name bigint, times bigint")
    repeated = named.withColumn("times", F.sum("times").over(Window.partitionBy("name"))).where("times > 1")
    crowded = F.when((F.col("times") > CROWD) & (F.col("at") >= 0), F.struct("at", "times"))
    marks = stored(repeated.groupBy("doc").agg(F.collect_set("at").alias("repeated"), F.collect_set(crowded).alias("crowded")))
    suspects = stored(probably_in(long, "doc", marks).join(marks, "doc"))

    strings = suspects.mapInArrow(_strings, "name bigint, part bigint, doc bigint, start bigint, last bigint, hashes binary")
    sorted_strings = strings.repartition("name", "part").sortWithinPartitions("name", "part")
    found = stored(sorted_strings.mapInArrow(_equal_strings, "doc bigint, first bigint, last bigint, string bigint"))
    in_parts = found.where("string IS NOT NULL").withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("string")))
    spans = found.where("string IS NULL").drop("string").unionByName(in_parts.where("times > 1").select("doc", "first", "last"))
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    lost = suspects.select("doc", "text").dropDuplicates(["doc"]).join(spans, "doc")
    return lost.select("doc", "text", "spans").mapInArrow(_remove, "doc bigint, n_removed bigint, n_spans bigint, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each of ``docs`` (``doc_id``, ``text``) without the strings that are repeated anywhere.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the text before, ``n_removed``, ``n_spans`` (removed runs), ``kept``
    (the remaining UTF-8 bytes) and ``text``, the same as a string, in which a character cut in two becomes a replacement
    character. A null text is empty. See :func:`texts_without_repeats` for what counts as repeated.
    """
    lost = stored(texts_without_repeats(docs))
    rows = docs.select("doc_id", row_key().alias("doc"), text_or_empty().alias("text"))
    none = F.lit(0).cast("bigint")
    whole = surely_not_in(rows, "doc", lost).withColumns({"n_removed": none, "n_spans": none, "kept": F.col("text").cast("binary")})
    changed = probably_in(rows, "doc", lost).join(lost, "doc", "left").withColumn("kept", F.coalesce("kept", F.col("text").cast("binary")))
    return whole.unionByName(changed).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        "kept",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is repeated elsewhere, what remains, and a digest of it."""
    rest = without_repeats(table(spark, source_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")
