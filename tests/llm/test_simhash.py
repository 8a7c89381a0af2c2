"""SimHash groups against fingerprints and links computed one by one."""

import random

import pytest
import xxhash

from shopflow.llm import simhash
from shopflow.llm.components import connected_components


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def signed(code):
    return code - (1 << 64) if code >= 1 << 63 else code


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_all_pairs_within_the_bit_distance_are_found(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1, 1 << 63}
    for code in list(codes):
        for flips in (1, 2, 2, 3, 4):
            codes.add(code ^ sum(1 << b for b in rng.sample(range(64), flips)))
    codes = sorted(codes)
    table = spark.createDataFrame([(i, signed(c)) for i, c in enumerate(codes)], "id long, simhash long")
    found = {tuple(r) for r in simhash.close_pairs(table, max_bits).collect()}
    pairs = ((a, b) for a in range(len(codes)) for b in range(a + 1, len(codes)))
    assert found == {(a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= max_bits}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"Wort{i}é" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "a b c", "a  B\tc\n", "a b c d"]
    for _ in range(25):
        text = [rng.choice(words) for _ in range(600)]
        texts += [" ".join(text), " ".join(text[:-1]), " ".join(text).upper(), " ".join([*text, "tail"])]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "one", 2)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, simhash int"), "doc_id")
    codes = [brute_fingerprint(t) for t in texts]
    links = [
        (a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 2
    ]
    groups = brute_components(range(len(codes)), links)
    want = [(i, signed(codes[i]), groups[i]) for i in [*range(len(codes)), 3]]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert len(links) > 50


def test_components_of_paths_stars_and_repeats(spark):
    rng = random.Random(2)
    links = [(i + 1, i) for i in range(1000, 1100)] + [(7, i) for i in range(8, 60)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(8, 7), (500, 500)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = brute_components({n for link in links for n in link}, links)
    del want[500]
    assert {k: v for k, v in found.items()} == {k: want[k] for k in found}
    assert set(found) == {n for a, b in links if a != b for n in (a, b)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.fingerprint_report(empty).collect() == []
