"""Small made-up document tables with awkward rows and columns whose names operators use themselves."""

import random

SCHEMA = "doc_id bigint, text string, key string, doc int, row int, bucket int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, 2, None) for i, t in rows], SCHEMA).repartition(3)


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n_words))


def components(links, nodes):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label
