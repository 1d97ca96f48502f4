"""Packing, coded files and token counts against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitweave.llm import huffman_files, packing, token_scan
from fitweave.llm.tokens import Encoder, tokenizer_file
from fitweave.session import new_work_path


def true_ids(name, texts, end):
    encoded = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    return [e.ids + [end] for e in encoded]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name):
    odd = ["a  b", "a   b \n\n c ", "\tx\t y", "It's  a\n\n\ntest <|endoftext|> of", " ́x é É", "...!?  ..\n..",
           "ΑΣ ΑΣ. x", "a\x1cb \x1f c", "don't I'LL 's", "x﻿ y ​ z", "a\x00b", "fooα ßtraße\n x", ""]
    got = Encoder(tokenizer_file(name), limit=8).encode(odd)
    want = Tokenizer.from_file(tokenizer_file(name)).encode_batch(odd, add_special_tokens=False)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_is_encoded_as_the_library_does(name):
    """All characters up to U+3000, alone and inside a word."""
    texts = [t for c in map(chr, range(1, 0x3001)) for t in (c, f"ab{c}cd {c}ef gh{c}")]
    want = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    got = Encoder(tokenizer_file(name)).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]


def test_packing_keeps_every_token(docs, rows):
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 256, keep_ids=True).persist()
    want = sorted((r[0], i) for r, i in zip(rows, true_ids("byte_bpe_50k.json", [r[1] or "" for r in rows], 0)))
    pieces = packed.toPandas()
    assert (pieces.offset + pieces.length <= 256).all()
    assert pieces.groupby("doc_id").length.sum().sum() == sum(len(i) for _, i in want)
    for doc_id, ids in want:
        mine = pieces[pieces.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert [x for part in mine.ids for x in part] == ids
        assert mine.ids_crc32.tolist() == [crc(p) for p in mine.ids]
        assert (mine.length.iloc[1:] == 256).all() and mine.start.iloc[0] == 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
    lengths = [len(r["ids"]) for r in packing.packed_sequences(packed).collect()]
    assert len(lengths) == pieces.sequence_id.nunique() and sum(lengths) == pieces.length.sum()


def test_the_pipeline_returns_every_token(spark, docs, rows):
    sequences = packing.packed_sequences(corpus_pipeline.pack(spark, docs, "")).collect()
    want = true_ids("byte_bpe_50k.json", [r[1] or "" for r in rows], 0)
    assert sorted(x for s in sequences for x in s.ids) == sorted(x for ids in want for x in ids)


def exact_bins(items, capacity):
    """Fewest sequences, by trying every place for each item."""
    best, items = len(items), sorted(items, reverse=True)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, rest + [room - items[i]])
        place(i + 1, rooms + [capacity - items[i]])

    place(0, [])
    return best


def test_plan_is_near_the_optimum_and_reduction_never_hurts():
    rng, extra = random.Random(3), 0
    for _ in range(150):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = {x: items.count(x) for x in items}
        reduced, left = packing.Plan(20), dict(counts)
        packing.fix_dominant_sets(left, reduced)
        rest = [x for x, n in left.items() for _ in range(n)]
        assert reduced.sequences + exact_bins(rest, 20) == exact_bins(items, 20)
        extra += packing.plan_sequences(counts, 20).sequences - exact_bins(items, 20)
    assert extra <= 3


def test_huffman_code_round_trip():
    rng = np.random.default_rng(0)
    for size in (1, 2, 3, 700, 40_000):
        ids = np.minimum(rng.zipf(1.3, 30_000), size) - 1
        lengths = huffman_files.code_lengths(np.bincount(ids, minlength=size))
        used = lengths[lengths > 0].astype(float)
        assert used.max() <= 16 and (2.0 ** -used).sum() <= 1
        codes = huffman_files.canonical_codes(lengths)
        for n in (0, 1, 4_096, 4_097, 30_000):
            data, offsets = huffman_files.encode_ids(ids[:n], lengths, codes)
            back = huffman_files.decode_ids(data, offsets, n, huffman_files.decoding_table(lengths, codes))
            assert (back == ids[:n]).all()


def test_coded_files_return_every_document(spark, docs, rows, no_docs):
    folder = new_work_path(spark, "coded-test")
    files = huffman_files.write_coded(docs, tokenizer_file("word_bpe_49k.json"), folder)
    got = sorted(tuple(r) for r in huffman_files.read_coded(files, folder).collect())
    ids = true_ids("word_bpe_49k.json", [r[1] or "" for r in rows], 1)
    want, start = [], 0
    for doc_id, found in sorted((r[0], i) for r, i in zip(rows, ids)):
        want.append((doc_id, start, len(found), crc(found)))
        start += len(found)
    assert got == want
    none = huffman_files.write_coded(no_docs, tokenizer_file("word_bpe_49k.json"), folder)
    assert huffman_files.read_coded(none, folder).count() == 0


def test_scan_finds_documents_across_blocks(spark):
    folder = new_work_path(spark, "flat-test")
    system, root = huffman_files.file_system(folder)
    system.create_dir(root)
    rng, want = random.Random(5), []
    for name, sizes in (("a", [1, 1, 40, 2, 300, 7]), ("b", [rng.randint(1, 9) for _ in range(200)]), ("c", []),
                        ("d", [64])):
        ids = np.concatenate([[5] * (n - 1) + [9] for n in sizes] or [[]]).astype("<u2")
        if name == "d":
            ids[-1] = 5  # never ended
        with system.open_output_stream(f"{root}/{name}.tokens") as out:
            out.write(pa.py_buffer(ids.tobytes()))
        want += [(name, i, sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    blocks = token_scan.list_blocks(spark, folder, 32)
    got = [(r[0][-8], *r[1:]) for r in token_scan.document_lengths(blocks, 9, 2, 32).collect()]
    assert sorted(got) == want


def test_packing_an_empty_table(no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
