"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a single pass over the text.

The automaton holds every piece of the vocabulary. Reading a text once, it reports at each
position all pieces that end there, by following its output links. The vocabulary is built by
merging pairs of pieces in a fixed order, so exactly one of them ends the encoding of the text up
to there: the one whose border with the piece before it no earlier merge crosses. The ids equal
those of the SentencePiece library, and the time grows with the length of a word, not its square.
Characters that no piece covers are written as byte pieces, so decoding gives the text back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeload.llm.common import table, text_or_empty

SPACE = "▁"
_CACHED_UNITS = 300_000
_CACHED_BORDERS = 1 << 18
# Pieces hold spaces only in front and no line breaks, so these parts of a text are encoded one by one.
_UNITS = re.compile(r" *[^ \n]+| +|\n")
_ACROSS_UNITS = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.")


class PieceCodec:
    """Vocabulary, automaton and a bounded cache of encoded parts for one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.spelled: list[bytes] = []
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                if _ACROSS_UNITS.search(piece):
                    raise ValueError(f"piece {i} joins words")
                self.spelled.append(piece.replace(SPACE, " ").encode())
                pieces.append((len(piece) > 1, -model.get_score(i), piece, i))
        # Single characters, then the others in the order in which they are merged; a piece's place is its rank.
        pieces.sort()
        self.ids = [i for *_, i in pieces]
        self._learn_merges([piece for *_, piece, _ in pieces])
        self.automaton.make_automaton()
        self.known_border = lru_cache(_CACHED_BORDERS)(self.border_stays)
        self.cache: dict[str, bytes] = {}

    def _learn_merges(self, pieces: list[str]) -> None:
        """Find the two halves that each piece is merged from; a single character is both of its halves."""
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.halves: list[tuple[int, int]] = []
        self.merges: dict[tuple[int, int], int] = {}
        for rank, piece in enumerate(pieces):
            splits = ((ranks.get(piece[:k], rank), ranks.get(piece[k:], rank)) for k in range(1, len(piece)))
            halves = next((s for s in splits if max(s) < rank and self.border_stays(*s)), None)
            if halves:
                self.merges[halves] = rank
            elif len(piece) > 1:
                raise ValueError(f"piece {self.ids[rank]} is not merged from others")
            self.halves.append(halves or (rank, rank))
            self.automaton.add_word(piece, (len(piece), rank))

    def border_stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces are what merging their characters in order gives.

        Their merges are undone, latest first. The border would not have lasted if the pieces on both
        sides of it could be merged before the merge undone last.
        """
        merges, halves = self.merges, self.halves
        limit = len(self.ids)
        while merges.get((left, right), limit) >= limit:
            inner_left, inner_right = halves[left][1], halves[right][0]
            if inner_left != left and (left > right or inner_right == right):
                limit, left = left, inner_left
            elif inner_right != right:
                # Of equal merges the left one goes first.
                limit, right = right + 1, inner_right
            else:
                return True
        return False

    def merged_pieces(self, part: str) -> list[int]:
        """The ids that merging the characters of a part in order gives."""
        # A literal "▁" is no space: it becomes a character that no piece holds.
        searched = part.replace(SPACE, "￿").replace(" ", SPACE)
        # For each position the start and rank of the piece that ends there; rank -1 is a character without a piece.
        starts, ranks, found = [0], [-1], 0
        for last, (size, rank) in self.automaton.iter(searched):
            if last < found:
                continue
            while found < last:
                starts.append(found)
                ranks.append(-1)
                found += 1
            before = ranks[last + 1 - size]
            if before < 0 or self.known_border(before, rank):
                starts.append(last + 1 - size)
                ranks.append(rank)
                found += 1
        starts += range(found, len(part))
        ranks += [-1] * (len(part) - found)
        ids, at = [], len(part)
        while at:
            start, rank = starts[at], ranks[at]
            ids += [self.ids[rank]] if rank >= 0 else [self.byte_ids[b] for b in reversed(part[start:at].encode())]
            at = start
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; a non-empty text is read with a space in front."""
        cache, out = self.cache, []
        for part in _UNITS.findall(" " + text) if text else ():
            ids = cache.get(part)
            if ids is None:
                if len(cache) >= _CACHED_UNITS:
                    cache.clear()
                ids = cache[part] = np.array(self.merged_pieces(part), "<i4").tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec per worker process, kept between tasks."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, an array of piece ids, to ``doc_id`` and ``text``. Null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            encoded = [codec.encode(t.as_py() or "") for t in batch.column("text")]
            offsets = np.cumsum([0] + [len(e) // 4 for e in encoded])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=["doc_id", "text", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, text string, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that the array ``ids`` spells; other columns stay."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)


def default_model() -> str:
    """The vocabulary with byte pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of all ``documents``, and whether decoding them gave the text back."""
    encoded = encode_documents(table(spark, source_dir, "documents"), default_model())
    restored = (F.col("decoded") == text_or_empty()).alias("restored")
    return decode_documents(encoded, default_model()).select("doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", restored)
