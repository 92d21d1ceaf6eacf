"""Near copies by fingerprint, against comparing every pair."""

from __future__ import annotations

import random

import pytest
import xxhash

from epilake.llm import simhash as S


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, radius: int) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[b], changed = group[a], True
    return group


def test_fingerprints_of_odd_texts(odd_texts):
    for _, text in odd_texts:
        assert S.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_tree_finds_all_numbers_within_the_radius():
    rng = random.Random(4)
    numbers = [rng.getrandbits(9) for _ in range(150)]
    tree = S.BKTree(numbers[0])
    for number in numbers:
        tree.add(number)
    for radius in (0, 1, 2, 4):
        for wanted in range(0, 512, 7):
            near = {n for n in numbers if (n ^ wanted).bit_count() <= radius}
            found = tree.within(wanted, radius)
            assert set(found) == near and len(found) == len(near)


@pytest.mark.parametrize("tree_size", [4096, 8])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, tree_size):
    monkeypatch.setattr(S, "TREE_SIZE", tree_size)
    rng = random.Random(tree_size)
    prints = [0, (1 << 64) - 1]
    for _ in range(25):  # clusters around a centre, with changes of up to three bits
        centre = rng.getrandbits(64)
        prints += [centre] + [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in range(rng.randint(0, 9))]
    prints = list(dict.fromkeys(prints))
    frame = spark.createDataFrame([(S._signed(p),) for p in prints * 2], "fingerprint long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in S.linked_fingerprints(frame, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    want = plain_components({p: p for p in prints}, 2)
    got = {p: p for p in prints}
    for _ in range(len(prints)):
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
    assert got == want


def test_near_copies_of_odd_documents(make_documents, odd_texts):
    story = dict(odd_texts)[5]
    rows = odd_texts + [(20 + k, story.replace(f"word{k} ", "changed ", 1)) for k in range(12)] + [(30, "Short text"), (31, "short TEXT"), (5, story), (None, story)]
    found = sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in S.near_copies(make_documents(rows)).collect()), key=str)
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    group = plain_components(dict(enumerate(p for _, p in prints)), 2)
    least = {g: min(prints[k][0] for k in group if group[k] == g and prints[k][0] is not None) for g in set(group.values())}
    assert found == sorted(((i, f"{p:016x}", least[group[k]]) for k, (i, p) in enumerate(prints)), key=str)
    assert len({c for _, _, c in found}) > 3
    assert S.near_copies(make_documents([])).count() == 0
