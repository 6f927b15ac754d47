"""Packing documents into training sequences of a fixed length with little padding.

Pieces are dealt at random into batches of about a thousand sequences, however large the corpus is.
A batch is packed by one task, and nothing about it leaves that task. Its lengths are counted in a histogram.
All combinations of up to three bins that fill a sequence are enumerated, and
non-negative least squares finds how often to repeat each so that together they use up
the histogram. The repeats are rounded down to what is there, and the lengths left over
are packed greedily, each into the fullest sequence with room for it. Every piece finds its
place in this plan by its rank among the pieces of its bin. Token ids are shuffled once.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.llm.common import stored, table
from lakeload.llm.tokens import token_pieces

SEQUENCE_TOKENS = 4096
BINS = 256
# Sequences in a batch: enough for well-filled ones, few enough for one task's memory (16 MB of token ids).
BATCH_SEQUENCES = 1024
_SOLVER_STEPS = 1500


@cache
def combinations(room: int) -> tuple[np.ndarray, float]:
    """All ways to fill ``room`` units with up to three pieces, and the largest step at which their fit converges.

    Units 0 stand for "no piece", so pairs and single pieces are triples too.
    """
    triples = np.array([(a, b, room - a - b) for a in range(room // 3 + 1) for b in range(a, (room - a) // 2 + 1)])
    fills = np.zeros((len(triples), room + 1))
    np.add.at(fills, (np.repeat(np.arange(len(triples)), 3), triples.ravel()), 1)
    return triples, 1 / np.linalg.norm(fills[:, 1:].T @ fills[:, 1:], 2)


def fitted_repeats(histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each of the combinations: non-negative least squares against ``histogram``, by accelerated projected gradients."""
    triples, step = combinations(len(histogram))
    wanted = np.concatenate([[0], histogram])
    x = ahead = np.zeros(len(triples))
    momentum = 1.0
    for _ in range(_SOLVER_STEPS):
        excess = np.bincount(triples.ravel(), np.repeat(ahead, 3), len(wanted)) - wanted
        excess[0] = 0
        new = np.maximum(ahead - step * excess[triples].sum(axis=1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as ``(bins, how many)``, using up a histogram in which bin ``b`` takes ``b + 1`` units of ``len(histogram)``.

    The work depends on the number of bins, not on how many pieces they count.
    """
    room, left = len(histogram), histogram.astype(np.int64).copy()
    triples, _ = combinations(room)
    repeats = np.floor(fitted_repeats(left) + 0.5).astype(np.int64)
    plan = []
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        need = Counter(units - 1 for units in triples[i].tolist() if units)
        times = min(int(repeats[i]), *(int(left[b]) // n for b, n in need.items()))
        if times:
            plan.append((tuple(need.elements()), times))
            for b, n in need.items():
                left[b] -= n * times

    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for b in range(room - 1, -1, -1):
        units, count = b + 1, int(left[b])
        while count:
            fits = min((r for r, found in open_by_room.items() if r >= units and found), default=None)
            if fits is None:
                each = min(room // units, count)
                open_by_room[room - each * units].append(((b,) * each, count // each))
                count %= each
                continue
            bins, times = open_by_room[fits].pop()
            each = min(fits // units, max(count // times, 1))
            used = min(times, count // each)
            open_by_room[fits - each * units].append((bins + (b,) * each, used))
            if used < times:
                open_by_room[fits].append((bins, times - used))
            count -= used * each
    return plan + [entry for found in open_by_room.values() for entry in found]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each bin the runs of its slots: first rank, first sequence and place within the sequence."""
    runs, taken, sequence = defaultdict(list), Counter(), 0
    for bins, times in plan:
        for place, b in enumerate(bins):
            runs[b].append((taken[b], sequence, place))
            taken[b] += times
        sequence += times
    return {b: np.array(r, np.int64) for b, r in runs.items()}


def pack_batch(pieces: pa.Table, window: int) -> pa.Table:
    """The pieces in the order of their places, with ``sequence_id`` (from 0) and ``offset`` added."""
    lengths = pieces.column("length").to_numpy().astype(np.int64)
    bins = -(-lengths * BINS // window) - 1
    by_bin = np.argsort(bins, kind="stable")
    slots = _slots(plan_sequences(np.bincount(bins, minlength=BINS)))
    sequence, place = np.empty(len(bins), np.int64), np.empty(len(bins), np.int64)
    for own in np.split(by_bin, np.flatnonzero(np.diff(bins[by_bin])) + 1):
        ranks, runs = np.arange(len(own)), slots[bins[own[0]]]
        run = runs[np.searchsorted(runs[:, 0], ranks, side="right") - 1]
        sequence[own], place[own] = run[:, 1] + ranks - run[:, 0], run[:, 2]
    order = np.lexsort((place, sequence))
    sequence, before = sequence[order], np.cumsum(lengths[order]) - lengths[order]
    offset = before - before[np.searchsorted(sequence, sequence)]
    return pieces.take(pa.array(order)).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack(pieces: DataFrame, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    Every row gets a place of its own, repeated rows too; offsets within a sequence start
    at 0 without gaps. Other columns stay, but the names ``_deal`` and ``_batch`` are taken. The rows of
    a sequence follow one another. An empty table gives no rows.
    """
    # Rows are dealt by their position, so that repeated ones part. It is stored, since a task that runs again may see another.
    dealt = stored(pieces.withColumn("_deal", F.xxhash64(F.monotonically_increasing_id())))
    tokens = dealt.agg(F.sum("length")).first()[0] or 0
    batches = -(-tokens // (BATCH_SEQUENCES * window)) or 1

    def place(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the batch before
        placed = pack_batch(batch.drop_columns(["_deal", "_batch"]), window)
        ids = placed.column("sequence_id").to_numpy() * batches + key[0].as_py()
        return placed.set_column(placed.schema.get_field_index("sequence_id"), "sequence_id", pa.array(ids))

    schema = StructType([*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")])
    return dealt.withColumn("_batch", F.pmod("_deal", F.lit(batches))).groupBy("_batch").applyInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents with their token ids (see :func:`lakeload.llm.tokens.token_pieces`) and their places in training sequences."""
    return pack(token_pieces(docs, tokenizer_path, window), window)


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, with a checksum of each piece's ids in place of the ids."""
    packed = packed_documents(table(spark, source_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
