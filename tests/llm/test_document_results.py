"""Results for a small folder of documents, compared with plain Python that works on one text after another.

All texts are made up for the test, secrets included.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeload.llm import (
    chat,
    exact_dedup,
    licences,
    outliers,
    packing,
    repeated_strings,
    resampling,
    secrets,
    sentence_pieces,
    vector_dedup,
)
from tests.llm.helpers import prose

SPACE, WORD = re.compile(r"[\x20\x09-\x0D]"), re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = prose(1, 120)
TEXTS = [
    (1, "One  text\nwith lines."),
    (2, "One text with\tlines."),
    (3, None),
    (4, ""),
    (5, " \n"),
    (6, prose(2, 90) + " " + PASSAGE + " é " + prose(3, 60)),
    (7, PASSAGE + "\n" + PASSAGE),
    (8, "naïve ✓ " + PASSAGE[:500] + prose(4, 30)),
    (9, "a line\na line\n\n\na line\n b # c $ " + prose(5, 70) + "\n" + prose(5, 12)),
    (10, 'é password = "abcdefghijkl1" AKIA' + "Z9" * 9 + " 0123456789abcdef01 token:short"),
    (11, prose(6, 200_000)),
    (12, "x" * 3000),
    (13, prose(7, 40).upper() + "_Ünder-Score 42"),
    (13, prose(7, 40).upper() + "_Ünder-Score 42"),
]
TARGET = [(1, prose(7, 80)), (2, None), (3, "42 score")]
SCHEMA = "doc_id bigint, text string, lang string, source string, key int, rank int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en" if i % 3 else None, "web", 1, 2) for i, t in TEXTS]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(TARGET, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no-documents"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        exact_dedup.document_copies,
        outliers.document_outliers,
        packing.document_sequences,
        repeated_strings.document_repeats,
        resampling.documents_like_benchmark,
        secrets.document_secrets,
    ],
)
def test_no_documents_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_exact_copies(spark, folder):
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), sha(t.encode())) for t, g in groups.items() for _, i in g)
    rows = exact_dedup.document_copies(spark, folder).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows if r["doc_id"] != 13)


def test_packed_ids(spark, folder):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in TEXTS}
    rows = packing.document_sequences(spark, folder).collect()
    assert sum(r["length"] for r in rows) == sum(len(ids[i]) for i, _ in TEXTS)
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]])) == (r["length"], r["ids_crc32"], r["doc_tokens"])


def test_repeated_strings(spark, folder):
    size = repeated_strings.STRING_BYTES
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    times = Counter(d[a : a + size] for _, d in data for a in range(len(d) - size + 1))
    expected = []
    for i, d in data:
        removed = np.zeros(len(d) + 1, bool)
        for a in range(len(d) - size + 1):
            if times[d[a : a + size]] > 1:
                removed[a : a + size] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~removed[:-1]])
        spans = int((removed[1:] & ~removed[:-1]).sum() + removed[0])
        expected.append((i, len(d), len(d) - len(kept), spans, sha(kept), kept.decode(errors="replace")))
    rows = repeated_strings.document_repeats(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert any(r["n_removed"] for r in rows)


def test_fixed_secret_patterns(spark, folder):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    got = {r["doc_id"]: r for r in secrets.document_secrets(spark, folder).collect()}
    for i, text in TEXTS:
        spans, counts = [], []
        for kind, (pattern, group, least) in enumerate(patterns.values()):
            found = [m.span() for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            counts.append(len(found))
            spans += [(a, kind, b) for a, b in found]
        digest = sha(",".join(f"{list(patterns)[k]}:{a}:{b}" for a, k, b in sorted(spans)).encode())
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"], got[i]["base_sha256"]) == (*counts, digest)
    assert got[10]["n_assign"] == got[10]["n_access"] == got[10]["n_hex"] == 1


def test_importance_ranks(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    buckets = lambda t: [zlib.crc32(w.encode()) % 10_000 for w in words(t)]
    corpus, target = (Counter(b for _, t in texts for b in buckets(t)) for texts in (TEXTS, TARGET))
    all_s, all_t = corpus.total() + 10_000, target.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * all_s / ((corpus[b] + 1) * all_t)))
    expected = []
    for i, text in TEXTS:
        found, noise = buckets(text), int(sha(f"2024:{i}".encode())[:8], 16)
        weight = sum(map(gain, found))
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    rows = resampling.importance_ranks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=60)
    rows = rows.collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)
    order = sorted((-score, i) for i, n, _, score in expected if n >= 20)
    drawn = sorted((r["rank"], r["doc_id"]) for r in rows if r["rank"])
    assert drawn == [(rank, i) for rank, (_, i) in enumerate(order[: len(order) * 60 // 100], 1)]


def test_word_statistics(spark, folder):
    got = {r["doc_id"]: r for r in outliers.document_outliers(spark, folder).collect()}
    for i, text in TEXTS:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {j for at, w in enumerate(windows) if times[w] > 1 for j in range(at, at + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(got[i])[1:7] == (*counts, failed), i
        assert not (failed and got[i]["kept"])
    assert got[9]["n_dup_lines"] == 2 and got[7]["base_failed"]


def test_conversation_digests(spark):
    # Made-up turns, some of which hold the template's own control strings.
    turns = [
        (1, 0, "user", "\\### Assistant: </turn> ok"),
        (1, 1, "assistant", "\\### Assistant: </turn> ok"),
        (1, 2, "user", None),
        (1, 3, "assistant", "naïve ✓\n" + prose(8, 30)),
        (2, 0, "system", ""),
        (2, 1, "user", "</turn>"),
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(rows)).collect()}
    assert got.keys() == {1, 2}
    for conv, row in got.items():
        own = [(role, text or "") for i, _, role, text in turns if i == conv]
        answers = "".join(text for role, text in own if role == "assistant")
        expected = (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own).encode()), len(answers), sha(answers.encode()))
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == expected
    assert chat.conversation_digests(chat.format_conversations(rows.limit(0))).count() == 0


@pytest.mark.parametrize("operator", [licences.document_licences, sentence_pieces.document_pieces])
def test_other_queries_accept_no_documents(spark, empty_folder, operator):
    assert operator(spark, empty_folder).collect() == []


def test_no_vectors_link_nothing(spark):
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).collect() == []
