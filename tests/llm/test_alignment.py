"""Aligned tokens of two tokenizers, against encoding whole texts and comparing all tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from epilake.llm import alignment as G


@pytest.fixture(scope="module")
def folder(tokenizer):
    return os.path.dirname(tokenizer)


@pytest.fixture(scope="module")
def whole(folder):
    """Align a whole text token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, G.PIECE_TOKENIZER))
    # A byte-level vocabulary writes visible Latin-1 characters as they are, the other bytes as U+0100 and on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def align(text):
        if not text:
            return "", Counter(), 0, 0
        a = [(i, bytes([letters[c] for c in first.id_to_token(i)])) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text, num_threads=1)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if any(b"".join(x for _, x in tokens) != f" {text}".encode() for tokens in (a, b)):
            return "", Counter(), 0, 0
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, data in tokens:
                own.append((i, at, at := at + len(data)))
            spans.append(own)
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= end) for own in spans))
            start = end
        links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
        return ";".join(groups), links, len(a), len(b)

    return align


HARD = [
    "two  spaces   and\n lines \n\n  more\t x ", " starts", "ends ", "  ", "don't we'll 'sabc x1y2 3,000.50 (a) [b] a'b",
    "<|endoftext|> and <s> </s> <unk>", "▁ is no space", "日本語のテキスト、です。 漢字", "é ï ﬁ a　b \x1c c\x1c d \u0085 e", "🙂🙂 family👨‍👩‍👧", "a\x00b",
    "a" + " " * 900 + "b", "\n" * 300 + "x", " " * 77, "x" * 700, "漢字" * 300 + "。" + "abc1" * 100,
]


def _rows(frame):
    return sorted(
        (r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], bytes(r["groups"]).decode(), tuple(sorted((x["pair"] >> 32, x["pair"] & 0xFFFFFFFF, x["times"]) for x in r["links"])))
        for r in frame.collect()
    )


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_alignments_are_those_of_whole_texts(spark, make_documents, odd_texts, folder, whole, size):
    rows = [(i, t and t[:3000]) for i, t in odd_texts] + [(100 + k, text) for k, text in enumerate(HARD)] + [(100, HARD[0])]
    want = []
    for i, text in rows:
        groups, links, n_a, n_b = whole(text)
        want.append((i, n_a, n_b, len(groups.split(";")) if groups else 0, sum(links.values()), groups, tuple(sorted((a, b, n) for (a, b), n in links.items()))))
    assert _rows(G.align_tokens(make_documents(rows), folder, size)) == sorted(want)


def test_fragments_compose_in_any_order(folder):
    encoder, rng = G.PairEncoder(folder), random.Random(8)
    text = " unbelievable tokenizations, " + "".join(rng.choice("ab1,é漢 ") for _ in range(300))
    run, same = encoder.run(text, 0, text, 0)
    assert same

    def seen(found):
        return b";".join(found.closed.texts), found.closed.n_groups, found.n_a, found.n_b, found.closed.pairs.tolist(), found.closed.times.tolist()

    for _ in range(40):
        # Each tokenizer's tokens are cut at places of its own.
        places = [sorted(rng.choices(range(len(ids) + 1), k=5)) for ids in (run.a, run.b)]
        pieces = []
        for (i, j), (k, l) in zip(*(zip([0, *p], [*p, n]) for p, n in zip(places, (len(run.a), len(run.b)))), strict=True):
            pieces.append(G.fragment(G.Run(run.a[i:j], run.a_bounds[i : j + 1], run.b[k:l], run.b_bounds[k : l + 1])))
        left = reduce(lambda x, y: x.then(y), pieces)
        right = reduce(lambda x, y: y.then(x), reversed(pieces))
        pairs = pieces[0].then(pieces[1]).then(pieces[2].then(pieces[3])).then(pieces[4].then(pieces[5]))
        assert seen(left) == seen(right) == seen(pairs) == seen(G.fragment(run))
        assert not np.any([len(left.head.a), len(left.tail.a), len(left.head.b), len(left.tail.b)])


def test_counts_of_links(spark, make_documents, folder, whole):
    texts = ["a b unbelievable", "a b c", "unbelievable things", "a a a", None, "a b c"]
    links = [whole(text)[1] for text in texts]
    counts = Counter(pair for own in links for pair in own)
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    want = sorted(
        (k % 5, sum(n for p, n in own.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in own.items())) for k, own in enumerate(links)
    )
    found = G.count_links(G.align_tokens(make_documents([(k % 5, text) for k, text in enumerate(texts)]), folder))
    assert sorted((r["doc_id"], r["n_best"], r["count_sum"]) for r in found.collect()) == want
    assert G.count_links(G.align_tokens(make_documents([]), folder)).count() == 0
