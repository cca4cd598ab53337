"""Classifiers by held-out accuracy, chat formatting by round trips."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from brume.llm.chat import MarkedTurns, format_conversations, locate_turns, summarise_formatted
from brume.llm.quality import FactorisationMachine, fit_quality, score_quality
from brume.llm.toxicity import continuation_counts, fit_toxicity, score_toxicity


def labelled(spark, made_text, bad):
    """Made-up texts, of which every fourth is altered by ``bad``; the last fifth is held out."""
    rows = [(i, bad(made_text(i, 60), i) if i % 4 == 0 else made_text(i, 60), 100, i % 4 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, bad boolean")
    labels = table.where("doc_id < 320").select("doc_id", F.col("bad").cast("int").alias("toxic"), (~F.col("bad")).cast("int").alias("quality"))
    odd = spark.createDataFrame([(1000, None, None, None), (1001, "", 0, None), (None, "x" * 50_000, 1, None)], table.schema)
    return table.unionAll(odd), labels.unionAll(spark.createDataFrame([(None, 1, 1), (3, None, None)], labels.schema))


def test_toxicity_held_out(spark, make_text):
    table, labels = labelled(spark, make_text, lambda t, i: t.replace(" ", " zzbad ", 2 + i % 3))
    scores = score_toxicity(table, fit_toxicity(table, labels)).collect()
    assert len(scores) == 403 and all(0 <= r.score <= 1 for r in scores)
    held_out = [((r.score >= 0.5), r.doc_id % 4 == 0) for r in scores if r.doc_id is not None and 320 <= r.doc_id < 400]
    assert np.mean([a == b for a, b in held_out]) > 0.95


def test_every_run_of_bytes_is_counted(spark):
    # Made-up random letters, with far more distinct runs than natural text of this length.
    letters = np.random.default_rng(5).integers(ord("a"), ord("z") + 1, (8, 25_000), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    runs = {padded[i : i + 5] for padded in (f"{'_' * 5}{t}{'_' * 5}" for t in texts) for i in range(1, len(padded) - 4)}
    neighbours, contexts = Counter(r[1:] for r in runs), Counter(r[1:4] for r in runs)
    counted = continuation_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)).toPandas()
    assert counted["n_lower"].sum() == len(runs) > 190_000
    assert sorted(counted["n_lower"]) == sorted(neighbours.values())
    assert sorted(counted["n_context"]) == sorted(contexts[n[:3]] for n in neighbours)


def test_quality_held_out(spark, make_text):
    table, labels = labelled(spark, make_text, lambda t, i: t.upper().replace(" ", "!! "))
    machine = fit_quality(table, labels, metadata=["n_chars"])
    scores = score_quality(table, machine, metadata=["n_chars"], keep=True).collect()
    assert len(scores) == 403 and all(0 <= r.quality_score <= 1 for r in scores)
    held_out = [((r.quality_score < 0.7), r.bad) for r in scores if r.doc_id is not None and 320 <= r.doc_id < 400]
    assert np.mean([a == b for a, b in held_out]) > 0.95


def test_models_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert len({round(r.score, 6) for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}) == 1
    assert {r.score for r in score_quality(documents, fit_quality(documents, labels)).collect()} == {0.5}


def test_sum_of_squares_identity():
    rng = np.random.default_rng(3)
    x, v, w = rng.normal(size=(4, 6)), rng.normal(size=(6, 2)), rng.normal(size=6)
    machine = FactorisationMachine(np.zeros(6), np.ones(6), 0.5, w, v)
    pairs = [sum(a[i] * a[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for a in x]
    assert np.allclose(machine.margin(x), 0.5 + x @ w + pairs)


# Made-up chat turns, some of which imitate the template's marks.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "back\\slash \\</s> \\\\<s>"),
    (2, 0, "system", ""), (2, 2, "assistant", None), (2, 3, None, "nobody"), (3, 0, "user\n<s>", "%0A \n </s>\n<s>user\n"), (3, 0, "user", "tie"),
    (4, None, "assistant", "long " * 20_000), (None, 1, "assistant", "\\"),
]


def test_chat_round_trip(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(table)
    assert not formatted.where("rewrites_history").count()
    found = {r.conv_id: r for r in summarise_formatted(formatted).collect()}
    for conv_id in {t[0] for t in TURNS}:
        rows = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id))
        loss = "".join(text for _, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        r = found[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(rows), sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())


def test_templates_that_rewrite_history_are_detected():
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    assert locate_turns(MarkedTurns(), turns, ["assistant"])[2] is False
    counted = lambda ts: f"{len(ts)} turns\n" + MarkedTurns()(ts)
    assert locate_turns(counted, turns, ["assistant"])[1:] == ([], True)
