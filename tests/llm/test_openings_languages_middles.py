"""The prefix trie and the rearranged texts by brute force, languages by held-out texts."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from brume.llm.fill_in_middle import Shares, fill_in_middle, rearrange, restore, restored_text
from brume.llm.language_id import bundle, fit_languages, identify_language
from brume.llm.prefix_trie import NO_ENDS, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, words int"


def made_up_conversations() -> list[tuple]:
    """Made-up chats: every third one is the same, many share openings, one is long, some rows are odd."""
    rows = []
    for c in range(90):
        said = ["hi", "hello there"] if c % 3 == 0 else ["hi", f"answer {c % 7}", "more\tof it", f"end {c % 2}"][: 1 + c % 4]
        rows += [(c, n, ("user", "assistant")[n % 2], text, "x", n) for n, text in enumerate(said)]
    rows += [(100, n, "user", f"turn {n}", None, None) for n in range(300)]
    rows += [(101, None, None, None, None, None), (101, 0, "user", "hi", None, None), (101, 1, "user", "hi", None, None)]
    rows += [(102, 0, "user", "hi", None, None), (102, 0, "user", "hi", None, None), (None, 0, "user", "hi", None, None)]
    return rows


def openings(rows: list[tuple], named: list[int]) -> set[tuple]:
    """All nodes by listing every opening of every conversation."""
    said = defaultdict(list, {c: [] for c in named})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(turn[2:] for turn in sorted(turns)) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    ends = {node: ",".join(str(c) for c in members[node] if paths[c] == node) for node in members}
    return {
        (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
         sha256(ends[n].encode()).hexdigest())
        for n in members
    }


@pytest.mark.parametrize("shard_turns", [100_000, 40])
def test_every_opening_is_a_node(spark, shard_turns):
    rows, named = made_up_conversations(), [5, 200, 201]
    ids = spark.createDataFrame([(i,) for i in [*named, None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, shard_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == openings(rows, named)


def test_trie_of_little(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    only_named = prefix_trie(empty, spark.createDataFrame([(7,), (7,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in only_named] == [(7, 0, None, 2, 0, 1, 0, sha256(b"7,9").hexdigest())]
    one = prefix_trie(spark.createDataFrame([(3, 0, "user", "a b", None, None)], TURNS)).orderBy("depth").collect()
    assert [(r.n_leaves, r.n_children, r.saved_tokens) for r in one] == [(1, 1, 0), (1, 0, 0)] and one[0].ends_sha256 == NO_ENDS


def test_languages_held_out(spark):
    # Made-up languages: words of syllables that differ, one of them outside the Latin alphabet.
    syllables = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["äch", "sto", "rin", "ung"], "cc": ["да", "ни", "ко", "вы"]}
    rng = np.random.default_rng(4)
    texts = [
        (i, " ".join("".join(rng.choice(syllables[name], 3)) for _ in range(12)).capitalize() + ".", name, i)
        for i, name in enumerate(np.repeat(list(syllables), 40).tolist())
    ]
    odd = [(900, None, "aa", 0), (901, "", "bb", 0), (902, "12 -- 3 \U0001f600", "cc", 0), (903, "KALOMI " * 50_000, None, 0), (None, "данико", None, 0)]
    table = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string, score int").repartition(4)
    profiles = fit_languages(table.where("doc_id % 4 > 0 or doc_id >= 900"))
    found = {r.doc_id: r for r in identify_language(table, profiles).collect()}
    assert len(found) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].lang_pred == name for i, _, name, _ in texts if i % 4 == 0)
    assert [found[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "cc"]


def test_languages_without_any(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    profiles = fit_languages(empty)
    assert identify_language(empty, profiles).count() == 0
    some = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert [tuple(r) for r in identify_language(some, profiles).collect()] == [(1, "und", 0.0)]


def test_bundles_add_up():
    import pyarrow as pa

    texts = pa.array(["One two", None, "two, ONE!", "x", "--"])
    each, lettered = bundle(texts, np.arange(5))
    both, _ = bundle(texts, np.array([0, 1, 0, 1, 1]))
    assert np.array_equal(both[0], each[0] + each[2]) and lettered.tolist() == [True, False, True, True, False]
    one, two, other = (bundle(pa.array([t]), np.zeros(1, int))[0][0] for t in ("abc", "abc", "cba"))
    assert np.array_equal(one, two) and abs(one @ other) < 0.5 * (one @ one)


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_rotations_restore_every_cut(form):
    text = "ab é\U0001f600 <P x".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            prefix, middle, suffix = text[:first], text[first:second], text[second:]
            expected = b"<P>" + prefix + b"<S>" + suffix if form == "psm" else b"<S>" + suffix + b"<P>" + prefix
            output = rearrange(text, first, second, form)
            assert output == expected + b"<M>" + middle and restore(output, form) == text


def test_fill_in_middle_by_regular_expression(spark, documents, texts):
    marked = spark.createDataFrame([(50, "holds <S> itself"), (51, "a")], "doc_id long, text string")
    table = documents.unionByName(marked, allowMissingColumns=True)
    found = fill_in_middle(table, Shares(rearranged=95, suffix_first=50)).withColumn("restored", restored_text("output", "form")).collect()
    given = dict([*texts, (50, "holds <S> itself"), (51, "a")])
    assert len(found) == len(given)
    forms = set()
    for r in found:
        text = given[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.restored == text and r.n_units == len(units)
        forms.add(r.form)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is r.middle_chars is None
            continue
        numbers = [int(sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8)]
        first, second = sorted(n % (len(units) + 1) for n in numbers)
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        head = f"<P>{prefix}<S>{suffix}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}"
        assert r.output == f"{head}<M>{middle}" and (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert forms == {"plain", "psm", "spm"} and {r.form for r in found if r.doc_id in (10, 11, 50)} == {"plain"}
    assert fill_in_middle(table.where(F.lit(False))).count() == 0
