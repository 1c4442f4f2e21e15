"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import random

import pytest
import xxhash

from salescope.llm import simhash
from salescope.llm.tables import components


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(codes, bits=3):
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}É" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one two"), (6, "ONE\ntwo"), (7, "a b c"), (8, "x " * 3000)]
    for base in range(12):
        text = [rng.choice(words) for _ in range(250)]
        for _ in range(9):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(250)] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, code string, id int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    codes = {i: slow_fingerprint(t) for i, t in rows}
    groups = slow_groups(codes)
    assert got == {i: (f"{codes[i]:016x}", groups[i]) for i in codes}
    assert 1 < len(set(groups.values())) < len(groups)


def test_dense_bucket_links_every_code_once(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64)}
    while len(codes) < 400:
        codes.add(rng.choice(sorted(codes)) ^ (1 << rng.randrange(64)))
    signed = [(c - (c >> 63 << 64),) for c in codes]
    links = simhash.close_codes(spark.createDataFrame(signed, "code long"))
    roots = {r.root for r in components(links).collect()}
    assert roots == {min(signed)[0]}
    assert links.count() < 20 * len(codes)


def test_empty_table_and_bad_distance(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        simhash.close_codes(docs.selectExpr("doc_id as code"), bits=9)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
