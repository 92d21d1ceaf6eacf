"""Packing and record files, against ids encoded text by text."""

from __future__ import annotations

import random
import struct
import zlib

import pytest

from epilake.llm.packing import best_fit, pack_sequences, token_pieces
from epilake.llm.records import frame_record, parse_records, read_records, token_starts, write_index, write_records
from epilake.llm.tokens import WordEncoder
from epilake.session import work_dir

# Made-up texts with marks, digits, contractions and special strings next to words.
HARD_TEXTS = ["It's 1,234.5!!  don't—stop", "á b c d", "x<|endoftext|>y. end", "İstanbul ΣΑΣ", "snake_case ,, . ''", "漢字 and 日本語。", '(see foo). "The end". "!! 5%, x_. été, न्.', "<|ENDOFTEXT|> a<|EndOfText|>b."]


def ids_of(tokenizer, texts, end):
    from tokenizers import Tokenizer

    coded = Tokenizer.from_file(tokenizer).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [code.ids + [end] for code in coded]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_words_give_the_ids_of_whole_texts(tokenizer):
    encoder = WordEncoder(tokenizer, limit=8)  # so small that it is emptied in between
    for _ in range(2):
        got = encoder.encode(text.encode() for text in HARD_TEXTS)
        assert [list(memoryview(ids).cast("I")) for ids in got] == [ids[:-1] for ids in ids_of(tokenizer, HARD_TEXTS, 0)]


def test_best_fit_takes_the_fullest_bin():
    bins = best_fit([5, 4, 3, 3, 2, 2, 1], 10)
    assert sorted(sum([5, 4, 3, 3, 2, 2, 1][k] for k in own) for own in bins) == [10, 10]
    assert best_fit([], 10) == [] and best_fit([10, 10], 10) == [[0], [1]]


def test_packed_sequences_hold_every_id_once(spark, make_documents, odd_texts, tokenizer):
    rows = odd_texts + [(100 + k, text) for k, text in enumerate(HARD_TEXTS)]
    expected = dict(zip([i for i, _ in rows], ids_of(tokenizer, [text for _, text in rows], 0), strict=True))
    packed = pack_sequences(token_pieces(make_documents(rows), 64, tokenizer=tokenizer), 64, slack=2).collect()
    places = {}
    for row in packed:
        own = expected[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.length, row.ids_crc32) == (64 * row.piece, len(own), crc(own))
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(row.length for row in packed) == sum(map(len, expected.values()))
    for own in places.values():
        ends = [0] + [offset + length for offset, length in sorted(own)]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64


def test_packing_needs_hardly_more_sequences_than_full_ones(make_documents, tokenizer):
    draw = random.Random(2)
    rows = [(k, " ".join("word" for _ in range(min(900, int(draw.expovariate(1 / 60)))))) for k in range(600)]
    packed = pack_sequences(token_pieces(make_documents(rows), 512, tokenizer=tokenizer), 512).collect()
    least = -(-sum(row.length for row in packed) // 512)
    assert len({row.sequence_id for row in packed}) <= least * 1.02 + 1


def test_no_documents_no_sequences(make_documents, tokenizer):
    assert pack_sequences(token_pieces(make_documents([]), tokenizer=tokenizer)).count() == 0


def test_records_come_back_in_order(spark, make_documents, odd_texts, tokenizer):
    path = work_dir(spark, "test-records")
    write_records(make_documents(odd_texts), path, tokenizer=tokenizer)
    index = write_index(spark, path, work_dir(spark, "test-index"))
    expected = dict(zip([i for i, _ in odd_texts], ids_of(tokenizer, [text for _, text in odd_texts], 1), strict=True))
    start = 0
    for row in sorted(token_starts(index).collect()):
        own = expected[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), crc(own))
        start += len(own)
    picked = {row.doc_id: row.ids for row in read_records(spark, path, index.where("doc_id in (3, 9)")).collect()}
    assert picked == {k: expected[k] for k in (3, 9)}


def test_damaged_records_are_noticed():
    record = frame_record(-5, b"\1\0\0\0") + b"\n"
    assert [x[2:] for x in parse_records(record * 2)] == [(-5, b"\1\0\0\0")] * 2
    short = frame_record(-5, b"\1\0\0\0", width=2) + b"\n"
    assert len(short) == len(record) - 2 and next(parse_records(short))[2:] == (-5, b"\1\0\0\0")
    for damaged in (record[:-1], b"\xff" + record[1:], record[:12] + b"\0" + record[13:]):
        with pytest.raises(ValueError):
            list(parse_records(damaged))
