"""Exact and near duplicates, repeated strings and similar vectors against brute force."""

import math
import re

import numpy as np
import pyarrow as pa

from lakeload.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, pack_filter, unpack_filter
from lakeload.llm.near_dedup import BLOCK_WEIGHT, DENSE_DEPTH, MIN_PERCENT_SHARED, TREES, across_blocks, drop_near_duplicates, near_duplicates, within_blocks
from lakeload.llm.repeated_strings import CROWD, STRING_BYTES, _repeated_runs, packed_hashes, texts_without_repeats
from lakeload.llm.vector_dedup import CELL_PART, similar_vectors
from tests.llm.helpers import components, documents, prose


def test_filter_round_trip():
    fingerprints, counts = np.array([3, 5, (7 << 32) | 1, (7 << 32) | 9]), np.array([1, 4, 2, 1])
    back = unpack_filter(pack_filter(fingerprints, counts))
    assert back[0].tolist() == fingerprints.tolist() and back[1].tolist() == counts.tolist()


def test_exact_duplicates(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab\n"), (4, "c"), (5, None), (6, " "), (7, ""), (8, "c"), (8, "c"), (None, "ab"), (9, "é ")]
    docs = documents(spark, rows)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    keep = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got}
    assert keep == {(1, 2, 4), (2, 2, 4), (3, 2, 4), (None, 2, 4), (4, 4, 3), (8, 4, 3), (5, 6, 3), (6, 6, 3), (7, 6, 3), (9, 9, 1)}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 6, 9]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_row_stays_once(spark):
    docs = documents(spark, [(3, "same row"), (3, "same row"), (3, "same row")])
    assert [r["kept"] for r in exact_duplicates(docs).collect()].count(True) == 1
    assert drop_exact_duplicates(docs).count() == 1


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_match_all_pairs(spark):
    rows = [(100, None), (101, ""), (102, " \t"), (103, "One two"), (104, "one\ttwo"), (105, "one two three")]
    for group in range(12):
        words = prose(group, 60).split()
        for copy in range(6):
            # Copies drift apart, some beyond the threshold.
            for at in range(copy):
                words[(at * 17 + copy * 5) % 60] = f"new{group}{copy}{at}"
            rows.append((group * 6 + copy, " ".join(words)))
    rows += [rows[-1], (None, rows[-1][1])]
    docs = documents(spark, rows)
    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(links, sets)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) and len(links) > 10
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["component_id"], r["n_shingles"]) == (expected[r["doc_id"]], len(sets[r["doc_id"]]))
    kept = [r["doc_id"] for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted({*expected.values(), None}, key=str)


def test_dense_regions_miss_very_few_pairs():
    assert (1 - (MIN_PERCENT_SHARED / 100) ** DENSE_DEPTH) ** TREES < 5e-5


def template_copies(n):
    """Texts of one template with a word of their own each, and two pairs that share little more than its beginning."""
    template = prose(50, 60)
    rows = [(i, f"{template} own{i}") for i in range(n)]
    for at, seed in ((n // 3, 51), (n // 2, 52)):
        tail = prose(seed, 40)
        rows[at], rows[at + 1] = ((at + k, f"{' '.join(template.split()[:45])} {tail} own{k}") for k in (0, 1))
    return rows


def test_near_copies_in_thousands_are_compared_in_proportion(spark):
    compared = {}
    for n in (3000, 6000):
        rows = template_copies(n)
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, rows)).collect()}
        expected = dict.fromkeys(range(n), 0) | {at + k: at for at in (n // 3, n // 2) for k in (0, 1)}
        assert got == expected

        # One region of all copies, in which the two pairs are found to be apart.
        blocks = n // 1000
        regions = spark.range(n).selectExpr("id node", "570L weight", "1L region", f"{n}L region_size", f"{blocks}L blocks", f"pmod(xxhash64(id), {blocks}L) block")
        labels = spark.createDataFrame(list(expected.items()), "node bigint, component bigint")
        groups = within_blocks(regions).unionByName(across_blocks(regions, labels)).groupBy("block", "visitors").count()
        compared[n] = sum(r["count"] ** 2 for r in groups.collect())
    assert compared[6000] < 2.2 * compared[3000]


def test_outsiders_of_a_dense_region_meet_all_of_its_members(spark):
    n, blocks = 400, 5
    regions = spark.range(n).selectExpr("id node", f"{BLOCK_WEIGHT // 80}L weight", "1L region", f"{n}L region_size", f"{blocks}L blocks", f"pmod(xxhash64(id), {blocks}L) block")
    labels = spark.range(n).selectExpr("id node", "IF(id % 3 = 0, id, 1) component")
    groups = {}
    for r in across_blocks(regions, labels).collect():
        groups.setdefault((r["block"], r["visitors"]), set()).add(r["node"])
    assert len(groups) > blocks
    for outsider in range(0, n, 3):
        assert set().union(*(g for g in groups.values() if outsider in g)) == set(range(n))


def without_repeated_strings(rows):
    """Sorted remains of the texts that lose something, from a table of all strings."""
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for i, d in data.items():
        for at in range(len(d) - STRING_BYTES + 1):
            seen.setdefault(d[at : at + STRING_BYTES], []).append((i, at))
    covered = {i: set() for i in data}
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                covered[i].update(range(at, at + STRING_BYTES))
    return sorted(bytes(b for k, b in enumerate(data[i]) if k not in gone) for i, gone in covered.items() if gone)


def test_repeated_strings_are_removed_byte_by_byte(spark):
    shared, tail = prose(1, 100), prose(2, 90)
    rows = [(1, "x" + shared + "1"), (2, prose(3, 200) + shared), (3, "-" * 900), (4, tail + tail), (5, None), (6, ""), (7, "é" * 250), (8, prose(9, 300))]
    expected = without_repeated_strings(rows)
    assert sorted(bytes(r["kept"]) for r in texts_without_repeats(documents(spark, rows)).collect()) == expected and len(expected) >= 4


def test_passage_in_very_many_texts(spark):
    passage, pair = prose(1, 100), prose(5, 12)
    # Two texts also share what follows the passage; only strings across parts of the crowd tell.
    after = {7: pair, CROWD: pair}
    rows = [(i, f"{i} {prose(i + 10, 4)} {passage} {after.get(i, prose(-i, 12))}") for i in range(2 * CROWD + 50)]
    expected = without_repeated_strings(rows)
    assert len(expected) == len(rows)
    assert sorted(bytes(r["kept"]) for r in texts_without_repeats(documents(spark, rows)).collect()) == expected


def test_strings_of_a_crowd_are_told_apart_by_whole_hashes():
    # Made-up hashes that differ in their last byte only.
    hashes = np.array([5, 5 + (1 << 56)], np.uint64)
    for part, repeated in ((0, 0), (None, 2)):
        rows = [{"name": 1, "part": part, "doc": i, "start": 0, "last": None, "hashes": packed_hashes(hashes[i : i + 1], part is not None)} for i in (0, 1)]
        schema = pa.schema([(c, pa.int64()) for c in ("name", "part", "doc", "start", "last")] + [("hashes", pa.binary())])
        assert _repeated_runs(pa.Table.from_pylist(rows, schema))["string"].null_count == repeated


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(160)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [math.nan] * 16, 0), (203, [None] * 16, 0), (204, rows[0][1], None), (205, [], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    units = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}
    links = [(a, b) for a, (u, x) in units.items() for b, (v, y) in units.items() if a != b and x == y and u @ v >= 0.98]
    expected = components(links, [r[0] for r in rows + odd])
    assert links
    for r in similar_vectors(vectors).collect():
        assert (r["n_links"], r["component_id"]) == (sum(a == r["vec_id"] for a, _ in links), expected[r["vec_id"]])


def test_vectors_of_a_crowded_cell_count_all_their_links(spark):
    n = CELL_PART + 300
    rows = [(i, [1.0, 0.5, i * 1e-6, 0.25], 1) for i in range(n)] + [(n, [-1.0, 0.5, 0.0, 0.25], 1), (n + 1, [1.0, 0.5, 0.0, 0.25], 2)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(vectors).collect()}
    assert got == dict.fromkeys(range(n), (n - 1, 0)) | {i: (0, i) for i in (n, n + 1)}


def test_unrelated_vectors_take_little_shuffled_data(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getName(): f.length() for f in map(files.apply, range(files.size()))}

    rows = [(i, v, 1) for i, v in enumerate(np.random.default_rng(4).normal(size=(5000, 64)).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    before = shuffled()
    assert similar_vectors(vectors).where("n_links = 0 AND kept").count() == len(rows)
    written = sum(size for name, size in shuffled().items() if name not in before)
    assert 0 < written < 4 * len(rows) * 64 * 4
