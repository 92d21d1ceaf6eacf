"""Repeated lines, repeated byte strings and alike documents, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from epilake.llm import suffixes
from epilake.llm.components import connected_components
from epilake.llm.jaccard import signatures, similar_documents
from epilake.llm.lines import repeated_lines
from epilake.llm.suffixes import DIVIDER, cut_repeats, repeated_windows


def within(a: str, b: str, edits: int) -> bool:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= edits


def edited(text: str, draw: random.Random) -> str:
    out = list(text)
    for _ in range(draw.randint(0, 3)):
        at = draw.randrange(len(out))
        out[at : at + draw.randint(0, 1)] = draw.choice(["c", "d", ""])
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines(make_documents, edits):
    draw = random.Random(edits)
    kinds = ["".join(draw.choice("ab ") for _ in range(draw.randint(11, 15))) for _ in range(30)]
    rows = [(i, "\n".join(edited(draw.choice(kinds), draw) for _ in range(3))) for i in range(50)] + [(60, None), (61, ""), (62, "\n \n")]
    lines = [(i, k, line.strip()) for i, text in rows for k, line in enumerate((text or "").split("\n")) if line.strip()]
    expected = {}
    for n, (i, k, line) in enumerate(lines):
        if any(line == other or (min(len(line), len(other)) >= 10 and within(line, other, edits)) for _, _, other in lines[:n]):
            expected.setdefault(i, []).append(k)
    assert {row.doc_id: row.repeats for row in repeated_lines(make_documents(rows), edits, 10).collect()} == expected


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(make_documents, odd_texts, size, percent):
    draw = random.Random(size)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.choice((4, 12, 60, 300)))] for _ in range(8)]
    rows = list(odd_texts)
    for i in range(100, 180):
        own = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            own[draw.randrange(len(own))] = f"new{draw.randrange(50)}"
        rows.append((i, " ".join(own)))
    sets = {}
    for i, text in rows:
        own = words(text)
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if own == old else own for i, own in label.items()}
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_documents(make_documents(rows), size, percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_large_sets_at_the_limit_share_a_signature(percent):
    draw = np.random.default_rng(percent)
    for size in (90, 150, 151, 400, 1000, 5000):
        for _ in range(60):
            left = draw.integers(0, 1 << 63, size).astype(np.uint64)
            right = left.copy()
            # Replacing m of n elements leaves n - m in common of n + m.
            replaced = size * (100 - percent) // (100 + percent)
            right[:replaced] = draw.integers(0, 1 << 63, replaced)
            assert np.intersect1d(signatures(left, percent), signatures(right, percent)).size
            # A subset differs in size as much as may be.
            assert np.intersect1d(signatures(left, percent), signatures(left[: -(-size * percent // 100)], percent)).size


def test_differences_that_spare_only_poor_parts_are_found():
    """Of a set's first-level parts, every one that tells much is spoilt, as far as the limit allows."""
    size, percent = 1000, 90
    draw = np.random.default_rng(3)
    left = draw.integers(0, 1 << 63, size).astype(np.uint64)
    right = left.copy()
    replaced = size * (100 - percent) // (100 + percent)
    own = signatures(left, percent)
    for _ in range(replaced):
        # Greedily replace the element that costs most common signatures.
        trials = [k for k in draw.integers(0, size, 12) if right[k] == left[k]]
        shared = []
        for k in trials:
            other = right.copy()
            other[k] = draw.integers(0, 1 << 63)
            shared.append((np.intersect1d(own, signatures(other, percent)).size, k, other[k]))
        if shared:
            _, k, value = min(shared)
            right[k] = value
    assert np.intersect1d(own, signatures(right, percent)).size


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (3, 7), (201, 200), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 200: 200, 201: 200}


@pytest.mark.parametrize("length", [24, 40, 400])
def test_repeated_windows(length):
    draw = random.Random(length)
    for _ in range(10):
        parts = [bytes(draw.choice(b"ab\0") for _ in range(draw.choice((5, length // 2, length, length + 7)))) for _ in range(5)]
        text = DIVIDER.join(b"".join(draw.choice(parts) for _ in range(3)) for _ in range(6)) + DIVIDER
        windows = [text[k : k + length] for k in range(len(text))]
        counts = Counter(windows)
        expected = [len(own) == length and DIVIDER not in own and counts[own] > 1 for own in windows]
        assert repeated_windows(np.frombuffer(text, np.uint8), length).tolist() == expected


def test_cut_repeats(make_documents, odd_texts):
    draw = random.Random(1)
    passages = ["".join(draw.choice("abcdé ") for _ in range(draw.choice((30, 59, 60, 90)))) for _ in range(12)]
    rows = odd_texts[:7] + [(i, "".join(draw.choice(passages) if draw.random() < 0.4 else f"{draw.random()}" * 3 for _ in range(5))) for i in range(100, 140)]
    texts = {i: (text or "").encode() for i, text in rows}
    counts = Counter(text[k : k + 60] for text in texts.values() for k in range(len(text) - 59))
    expected = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 59):
            if counts[text[k : k + 60]] > 1:
                gone[k : k + 60] = b"\1" * 60
        kept = bytes(x for x, out in zip(text, gone, strict=True) if not out)
        expected[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    assert {row[0]: tuple(row[1:]) for row in cut_repeats(make_documents(rows), 60).collect()} == expected


def test_text_dealt_to_several_blocks_does_not_repeat_itself(make_documents, monkeypatch):
    """Texts share one short passage, too short to be cut, and repeat nothing else but one pair."""
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 2000)
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh") for _ in range(50)) + "one passage that all of them hold, but not long enough" + "".join(draw.choice("abcdefgh") for _ in range(50)) for _ in range(60)]
    texts[7] = texts[31][:130] + texts[7][130:]
    counts = Counter(text[k : k + 60] for text in texts for k in range(len(text) - 59))
    expected = {i: len({k + j for k in range(len(text) - 59) if counts[text[k : k + 60]] > 1 for j in range(60)}) for i, text in enumerate(texts)}
    assert {i for i, removed in expected.items() if removed} == {7, 31}
    assert {row.doc_id: row.n_removed for row in cut_repeats(make_documents(list(enumerate(texts))), 60).collect()} == expected


def test_rows_that_share_an_id_or_have_none(make_documents):
    passage = "".join(chr(97 + k * k % 23) for k in range(90))
    rows = [(1, f"one {passage}"), (1, f"one {passage}"), (1, "short"), (None, passage), (2, "other text")]
    got = sorted((str(row.doc_id), row.n_removed, row.text) for row in cut_repeats(make_documents(rows), 60).collect())
    assert got == [("1", 0, "short"), ("1", 94, ""), ("1", 94, ""), ("2", 0, "other text"), ("None", 90, "")]
    lines = {row.doc_id: row.repeats for row in repeated_lines(make_documents([(1, "a\nb\na"), (1, "a\nb\na"), (2, "b")])).collect()}
    assert lines == {1: [2], 2: [0]}


def test_empty_tables(make_documents):
    none = make_documents([])
    assert [f(none).count() for f in (repeated_lines, similar_documents, cut_repeats)] == [0, 0, 0]
