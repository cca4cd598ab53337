"""Corpus operators against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from brume.llm import packing, repeated_passages, token_files
from brume.llm.decontamination import find_contamination
from brume.llm.fingerprints import PrefixHashes, common_extension, fingerprint_documents, likeness, sketch
from brume.llm.near_duplicates import near_duplicate_groups
from brume.llm.packing import Mixture, pack_documents, target_shares
from brume.llm.repeated_passages import MATCH, longest_previous_factors, remove_repeated_passages
from brume.llm.scratch import likely
from brume.llm.sharding import shard_documents, write_shards
from brume.llm.token_files import read_token_files, write_token_files
from brume.llm.token_ids import encoder


FRESH: dict[str, Tokenizer] = {}


def expected_ids(tokenizer_file, text):
    if tokenizer_file not in FRESH:
        FRESH[tokenizer_file] = Tokenizer.from_file(tokenizer_file)
    return FRESH[tokenizer_file].encode(text or "", add_special_tokens=False).ids + [0]


def test_encoder_equals_tokenizer(tokenizer_file):
    odd = ["<|endoftext|>", "end <|endoftext|> of<|endoftext|>\n<|endoftext", "|>", "", None, " ", "a  b", " a", "a ", "a \n b", "a\u00a0 b", "a \u2003b", "it's 'll 12 3", "a\x0b b\x1c d", "\n\n  f():\n return\t1",
           "<|endoftext|> x", "é!×! \u0301 y", "….. …!a", "a \x00 c", "\ufeff b", "A.\nB\n\nC"]
    ids, bounds = encoder(tokenizer_file).encode(pa.array(odd))
    for text, a, b in zip(odd, bounds, bounds[1:]):
        assert ids[a:b].tolist() == expected_ids(tokenizer_file, text), repr(text)


def test_token_files_round_trip(documents, texts, tokenizer_file, scratch):
    write_token_files(documents, tokenizer_file, f"{scratch}/files")
    rows = read_token_files(documents.sparkSession, f"{scratch}/files").collect()
    assert len(rows) == len(texts)
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        ids = expected_ids(tokenizer_file, dict(texts)[row.doc_id])
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(row.ids)
        start += len(ids)
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)[1:]] == sorted(i for i, _ in texts if i is not None)
    some = read_token_files(documents.sparkSession, f"{scratch}/files", [12, 99]).collect()
    assert [(r.doc_id, r.start) for r in some] == [(r.doc_id, r.start) for r in rows if r.doc_id == 12]


def test_dictionary_learns_from_whole_texts(spark, tokenizer_file, scratch, monkeypatch):
    samples = []
    monkeypatch.setattr(token_files, "train_dictionary", lambda found: samples.extend(found) or b"")
    documents = spark.createDataFrame([(i, "start " * 2000 + "later " * 8000) for i in range(20)], "doc_id long, text string")
    write_token_files(documents, tokenizer_file, f"{scratch}/files")
    later = np.array(expected_ids(tokenizer_file, "x later")[-2], "<u2").tobytes()
    assert len(samples) == 20 and sum(later in s for s in samples) > 10


@pytest.mark.parametrize("targets", [None, {"s1": 0.7, "s2": 0.2}])
def test_packing_keeps_every_id_once(documents, texts, tokenizer_file, targets):
    rows = pack_documents(documents, tokenizer_file, length=256, window=4096, targets=targets).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for doc_id, text in texts:
        joined = [i for _, ids in sorted(pieces[doc_id].items()) for i in ids]
        assert joined == expected_ids(tokenizer_file, text)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts.items()):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0


@pytest.mark.parametrize("targets", [None, {"s3": 0.5, "big": 0.25}])
def test_small_sources_keep_their_part(spark, make_text, tokenizer_file, monkeypatch, targets):
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    monkeypatch.setattr(packing, "ORDERED", 10_000)
    texts = [(i, make_text(i, 60), f"s{i // 40}" if i < 400 else "big") for i in range(900)] + [(900, make_text(900, 3000), "s5")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string").coalesce(2)
    rows = pack_documents(documents, tokenizer_file, length=256, window=4096, targets=targets).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.source].append((r.sequence_id * 256 + r.offset, r.length))
    for doc_id, text, _ in texts:
        assert [i for _, ids in sorted(pieces[doc_id].items()) for i in ids] == expected_ids(tokenizer_file, text)
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {sum(map(len, pieces[doc_id].values()))}
    total = sum(r.length for r in rows)
    if targets:
        sent = sum(n for _, n in places["s3"])
        assert max(place for place, _ in places["s3"]) < 2 * sent + 2 * 4096
    else:
        for found in places.values():
            assert 0.3 < sum(n for place, n in found if place < total / 2) / sum(n for _, n in found) < 0.7


def test_mixture_follows_targets():
    totals, shares, window = np.array([900_000, 600_000, 500_000]), np.array([0.5, 0.3, 0.2]), 65_536
    mixture = Mixture(totals, shares, window)
    for done in range(1, 20):
        sent = mixture.bursts_by(np.array([done]))[0] * 2048
        assert np.abs(sent - shares * window * done).max() <= 2048


def test_sources_without_target_share_the_rest():
    queues = {f"s{i}": i for i in range(20)}
    totals = np.array([1_000_000, 1_000_000, *[50_000] * 17, 150_000])
    shares = target_shares(totals, queues, {"s0": 0.7, "s1": 0.2, "absent": 0.05})
    assert np.allclose(shares, [0.7, 0.2, *[0.0025] * 17, 0.0075])
    assert np.allclose(target_shares(totals[:2], queues, {"s0": 1.0}), [1, 1e-6])


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_longest_previous_factors_equal_a_search_of_all_texts(letters):
    rng = np.random.default_rng(len(letters))
    texts = ["".join(rng.choice(list(letters), n)) for n in (50, 51, 64, 90, 90, 70)]
    texts += [texts[3], texts[4][10:75], texts[2][:30] + texts[5]]
    ids = np.array([4, 9, 2, 7, 1, 7, 3, 8, 0])
    lengths = np.array([len(t) for t in texts])
    raw = np.frombuffer("".join(texts).encode() + bytes(8), dtype=np.uint8)
    found = longest_previous_factors(raw, np.cumsum(lengths) - lengths, lengths - MATCH + 1, ids)
    strings = [(i, t[at : at + MATCH]) for i, t in zip(ids, texts) for at in range(len(t) - MATCH + 1)]
    shared = [max((len(os.path.commonprefix([a, b])) for j, b in strings if j < i), default=0) for i, a in strings]
    assert found.tolist() == shared


def expected_cuts(texts):
    seen, expected = set(), {}
    for doc_id, text in sorted(((i, t) for i, t in texts if i is not None)):
        raw, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        own = [raw[i : i + MATCH] for i in range(len(raw) - MATCH + 1)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + MATCH] = b"\1" * MATCH
        seen.update(own)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore"))
    return expected


def found_cuts(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.kept_text) for r in rows if r.doc_id is not None}


def test_repeated_passages_equal_brute_force(documents, texts):
    expected = expected_cuts(texts)
    rows = remove_repeated_passages(documents).collect()
    assert len(rows) == len(texts)
    assert found_cuts(rows) == expected
    assert expected[5][1] == expected[5][0] and 0 < expected[18][1] < expected[18][0]


def test_text_around_a_common_line_is_spread(spark, make_text, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 800)
    # Made-up documents: one line in all of them, in places twice, and rules of dashes.
    line = make_text(1, 12)
    texts = [(i, f"{make_text(100 + i, 9)} {line} {'-' * (i % 4 * 60)} {make_text(500 + i, 9)}{line * (i % 5 == 0)}") for i in range(200)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(4).checkpoint()
    chunks = repeated_passages._chunks(documents)
    shared = chunks.join(repeated_passages._shared_anchors(chunks, 16), "chunk")
    sizes = Counter()
    for row in repeated_passages._stretches(shared, 16).where("texts IS NOT NULL").collect():
        records = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.records), repeated_passages._RECORD)
        sizes.update((row.bucket, anchor) for anchor in records["anchor"].tolist())
    assert max(sizes.values()) <= 10
    assert found_cuts(remove_repeated_passages(documents).collect()) == expected_cuts(texts)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, texts, size, percent):
    sets = {}
    for doc_id, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if i is not None and sets[i])
    for _ in ids:
        for a in ids:
            for b in ids:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicate_groups(documents, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)
    assert group[7] == group[5] == 3 and group[13] == 12


def test_contamination_finds_short_items_in_long_texts(spark, documents, texts):
    long = dict(texts)[15].split()
    items = [(1, " ".join(long[3000:3025])), (2, " ".join(long[10:30]).upper() + "!"), (3, "not in any document at all"), (4, ""), (5, None),
             (6, "one two"), (7, " ".join(long[3000:3025])), (8, " ".join([*long[50:80], *(f"new{k}" for k in range(40))]))]
    found = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(15, 1), (15, 7), (15, 2), (12, 6), (13, 6)}
    assert all(r.containment == r.n_shared / r.n_shingles >= 0.8 for r in found)


def test_contamination_finds_items_of_few_words_inside_texts(spark):
    texts = [(1, "It was Forty-two, he said, and left the room."), (2, "forty he said two"), (3, "forty two"), (4, "the capital of France is Paris")]
    items = [(1, "forty two"), (2, "Paris"), (3, "capital of France is Paris"), (4, "is Paris the")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 1), (4, 2), (4, 3)}


def test_shards_fit_their_limit(documents, texts, scratch):
    limit = 5000
    rows = shard_documents(documents, limit).collect()
    assert len(rows) == len(texts)
    sizes, members = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert all(size <= limit or members[shard] == 1 for shard, size in sizes.items())
    names = [s for s in sizes if s != "all"]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    write_shards(documents, f"{scratch}/shards", limit)
    assert documents.sparkSession.read.parquet(f"{scratch}/shards").count() == len(texts)


def test_shards_keep_columns_of_any_name(spark):
    rows = [(i, "word " * 40, f"d{i}", i) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, depth string, hash int")
    found = shard_documents(table, 2000).collect()
    assert {(r.doc_id, r.depth, r.hash) for r in found} == {(i, f"d{i}", i) for i in range(50)} and len({r.shard for r in found}) > 1


def test_likely_rows_hold_all_that_are_asked_for(spark):
    ids = spark.range(0, 3000, 3).withColumnRenamed("id", "doc_id")
    rows = spark.range(-50_000, 50_000).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in likely(rows, ids).collect()}
    assert set(range(0, 3000, 3)) <= found and len(found) < 100_000 / 16 + 1000
    assert likely(rows, ids.limit(0)).count() == 0


def test_fingerprints(documents, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
    order = sorted((i for i, _ in texts if i is not None), reverse=True) + [None]
    content = {i: t or "" for i, t in texts}
    for i, after in zip(order, [*order[1:], order[0]]):
        text, row = content[i], rows[i]
        edited = text[: len(text) - len(text) // 3] + content[after][: len(text) // 3]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        same = next((k for k, (a, b) in enumerate(zip(text, content[after])) if a != b), min(len(text), len(content[after])))
        assert row.same_start == same
    assert rows[3].fingerprint == rows[5].fingerprint != rows[7].fingerprint
    assert rows[15].near_edited > 0.3 > rows[15].near_next and rows[13].near_next == 1.0


def test_fingerprints_cover_texts_without_blanks():
    # Made-up runs of Chinese characters.
    one, other = ("".join(map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9FA5, 3000))) for seed in (1, 2))
    opening = other[:30]
    texts = [one, one[:2000] + other[:1000], opening + one, opening + other, one[:1500] + "\u4e00" + one[1500:], "ab" * 900, "ab" * 600 + "cd" * 300]
    _, samples, _ = sketch(texts)

    def near(a, b):
        return likeness(samples[[a]], samples[[b]])[0]

    assert 0.3 < near(0, 1) < 0.8
    assert near(2, 3) < 0.2 and near(0, 2) > 0.8 and near(0, 4) > 0.8
    assert near(5, 6) < 1
    assert (sketch([other, one])[1][1] == samples[0]).all()


def test_common_extension_by_binary_search():
    a, b = PrefixHashes("xxabcdefg"), PrefixHashes("abcdeZ")
    assert common_extension(a, 2, b, 0, 6) == 5
    assert common_extension(a, 0, b, 0, 6) == 0


def test_empty_table(spark, documents, tokenizer_file, scratch):
    nothing = documents.limit(0)
    write_token_files(nothing, tokenizer_file, f"{scratch}/none")
    results = [
        read_token_files(spark, f"{scratch}/none"), fingerprint_documents(nothing), remove_repeated_passages(nothing),
        near_duplicate_groups(nothing), pack_documents(nothing, tokenizer_file), shard_documents(nothing, 100),
        find_contamination(nothing, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_suffixes_are_sorted_in_groups_that_keep_anchors_whole(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 500)
    records = np.zeros(300, dtype=repeated_passages._RECORD)
    records["anchor"] = np.random.default_rng(1).integers(0, 40, 300)
    records["length"] = 60
    groups = list(repeated_passages._anchor_groups(records))
    assert len(groups) > 10
    assert sorted(np.concatenate(groups)) == list(range(300))
    assert sum(len(set(records["anchor"][g])) for g in groups) == len(set(records["anchor"]))
