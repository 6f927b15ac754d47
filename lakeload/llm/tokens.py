"""Token ids of whole texts, by a public BPE vocabulary with word ends, each new word encoded once.

The vocabulary drops white space and never joins words, so a text's ids are those of
its words in order. Most words of a corpus repeat. Arrow splits the texts, numbers their distinct words and
puts the ids together. The words that are new go through the tokenizer together: Latin words without their case and
final sign, all others with a sign between them that is a token of its own and in none of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from lakeload.llm.common import in_chunks

END_OF_DOCUMENT = 2
# Two generations of words are remembered, each of about this size.
_CACHE_BYTES = 48 << 20
# What a remembered word takes besides its characters and ids.
_BYTES_PER_WORD = 150
_CHUNK_CHARACTERS = 1 << 21
_MARK = "~"
# Latin letters, which the tokenizer only turns to lower case, and a sign that it always parts from them.
_SIGNS = ".,:;!?"
_LATIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_SIGNS}]?$"


def _packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to those of the tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark_id,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.sign_ids = pa.array([_packed(self.tokenizer.encode(s, add_special_tokens=False).ids) for s in _SIGNS], pa.binary())
        # The same vocabulary for lower-case Latin words between spaces, which byte-level texts spell as below.
        self.latin = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin.pre_tokenizer = pre_tokenizers.Sequence([byte_level, pre_tokenizers.Split("Ġ", "removed")])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Free the memory of all known words."""
        self.words, self.older, self.size = {}, {}, 0

    def _remember(self, words: dict[str, bytes]) -> None:
        self.words.update(words)
        self.size += _BYTES_PER_WORD * len(words) + sum(map(len, words)) + sum(map(len, words.values()))

    def _learn_latin(self, words: set[str]) -> None:
        """Learn words of lower-case Latin letters, each of which ends at the only id that ends a word."""
        ids = np.array(self.latin.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        self._remember({w: data[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)})

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if _MARK not in w and "<|" not in w]
        ids = np.array(self.tokenizer.encode_batch_fast([f" {_MARK} ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        data, ends = ids.tobytes(), np.flatnonzero(ids == self.mark_id)
        places = zip(plain, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=False)
        self._remember({w: data[4 * a : 4 * b] for w, a, b in places})
        # These hold the mark, or may hold a special token.
        self._remember({w: _packed(self.tokenizer.encode(w, add_special_tokens=False).ids) for w in words.difference(plain)})

    def _known(self, words: pa.Array, learn: Callable[[set[str]], None]) -> pa.Array:
        """Ids of each word, after learning the new ones."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        new = set(words).difference(self.words)
        self._remember({w: self.older[w] for w in new if w in self.older})
        if new := new.difference(self.words):
            learn(new)
        return pa.array(map(self.words.__getitem__, words), pa.binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD)
        latin, is_other = words.filter(is_latin), pc.invert(is_latin)
        letters = self._known(pc.utf8_lower(pc.utf8_rtrim(latin, _SIGNS)), self._learn_latin)
        signs = self.sign_ids.take(pc.index_in(pc.utf8_slice_codeunits(latin, -1), pa.array(list(_SIGNS))))
        ids = pc.replace_with_mask(pa.nulls(len(words), pa.binary()), is_latin, pc.binary_join_element_wise(letters, signs.fill_null(b""), b""))
        return pc.replace_with_mask(ids, is_other, self._known(words.filter(is_other), self._learn))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text; the texts are held as words, so they should be short together."""
        if self.size > _CACHE_BYTES:
            self.words, self.older, self.size = {}, self.words, 0
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = words.values.dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()

    def encode_long(self, text: str) -> bytes:
        """Ids of one text of any length, a run of words at a time."""
        ids, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _CHUNK_CHARACTERS)
            end = len(text) if end < 0 else end
            ids += self.encode([text[start:end]])
            start = end
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(path)


def piece_encoder(tokenizer_path: str, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function behind :func:`token_pieces`, for batches of ``doc_id`` and ``text``."""
    end, size = _packed([END_OF_DOCUMENT]), 4
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for a, b in in_chunks([len(text) for text in texts], _CHUNK_CHARACTERS):
                encoded = encoder.encode(texts[a:b]) if b > a + 1 else [encoder.encode_long(texts[a])]
                source, rows = [], []
                for i, ids in enumerate(encoded, a):
                    ids += end
                    for at in range(0, len(ids), window * size):
                        piece = ids[at : at + window * size]
                        source.append(i)
                        rows.append((at // size, len(piece) // size, piece, len(ids) // size))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
                doc_id = batch.column("doc_id").take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays([doc_id, *columns], names=["doc_id", *schema.names])
        encoder.forget()

    return encode


def piece_schema(docs: DataFrame) -> str:
    """Columns of :func:`token_pieces`."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int) -> DataFrame:
    """Cut each document's token ids, with an end-of-document id, into pieces of at most ``window``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (binary, little-endian unsigned 32-bit) and ``doc_tokens``. A null or empty text is one
    piece with the end-of-document id alone. The tokenizer file must be readable on every executor.
    """
    return docs.select("doc_id", "text").mapInArrow(piece_encoder(tokenizer_path, window), piece_schema(docs))
