"""The text operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import time
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from fraudlens.llm import chat_format, decontamination, host_quality, jaccard_join, language_id, merge_dropout, suffix_repeats, toxicity
from fraudlens.llm.links import FREES_SHUFFLES, written

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, component string"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "tu", "re", "so", "ne"]) for _ in range(4)) for _ in range(n))


PASSAGE = prose(70, 1)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, a very long text, nulls, repeats, clashing columns."""
    near = PASSAGE.split()
    near[3] = "changed"
    texts = [
        (1, prose(200, 2)),
        (2, prose(200, 2)),
        (3, prose(60, 3) + " " + PASSAGE + " " + prose(80, 4)),
        (4, prose(90, 5) + " " + PASSAGE + " " + prose(40, 6)),
        (5, PASSAGE.upper()),
        (6, " ".join(near)),
        (7, None),
        (8, ""),
        (9, " \t\n "),
        (10, "two words"),
        (11, "Two  words"),
        (12, prose(30_000, 7)),
        (None, prose(200, 2)),
        (13, prose(150, 8)),
        (13, prose(150, 8)),
    ]
    return spark.createDataFrame([(i, t, "en", "host", 0, "x") for i, t in texts], SCHEMA)


def test_jaccard_components(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got[2] == (196, 1) and got[6][1] == 5 and got[5] == (66, 5)
    assert got[11] == (1, 10) and got[7] == got[7][:1] + (7,) and got[8] == (0, 8) and got[9] == (0, 9)
    assert got[None] == (196, None) and got[3][1] == 3 and got[13] == (146, 13)
    assert jaccard_join.jaccard_components(docs).count() == docs.count()
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


def test_families_of_near_copies_match_brute_force(spark):
    rows, draw = [], random.Random(0)
    for i in range(120):
        words = prose(120, 100 + i % 2).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    best = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    best[a] = best[b] = min(best[a], best[b])
        if all(best[best[a]] == best[a] for a in best):
            break
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == best


def test_texts_well_below_the_similarity_are_rarely_compared(spark):
    """Of a family at about 0.6, few pairs but those at 0.8 or more are left for a comparison of whole texts."""
    rows = []
    for i in range(40):
        words = prose(400, 50).split()
        for place in random.Random(i // 2).sample(range(0, 400, 10), 9):
            words[place] = f"edit{i // 2}"
        words[5] = f"own{i}"
        rows.append((i, " ".join(words)))
    rows.append((50, rows[4][1]))
    texts = spark.createDataFrame(rows, "id long, text string")
    nodes = texts.mapInArrow(jaccard_join._sketch, "node long, n long, sketch array<long>, bands array<long>").withColumn("component", F.col("node"))
    pairs = jaccard_join._opened_pairs(nodes, written(jaccard_join._asked(nodes).withColumn("component", F.col("node")), "asked"))
    found = {tuple(sorted(p)) for p in pairs.collect()}
    assert found >= {(i, i + 1) for i in range(0, 40, 2)} | {(4, 50), (5, 50)}
    assert len(found) < 200, "of 820 pairs"


@pytest.mark.parametrize("before, after", [(0, 5), (5, 0), (3, 2)])
def test_passages_around_a_common_line(spark, before, after):
    """Pairs share a few words beside a line of 45 words that all documents have."""
    line, rows = prose(45, 20), []
    for i in range(80):
        head, tail = (prose(before, 500 + i // 2), prose(after, 700 + i // 2))
        rows.append((i * 37 % 80, f"{prose(30, 1000 + i)} {head} {line} {tail} {prose(30, 2000 + i)}"))
    pairs = {(rows[i][0], rows[i ^ 1][0]) for i in range(80)}
    got = suffix_repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in got} == pairs


def test_benchmark_leaks(spark, docs):
    words = PASSAGE.split()[10:45]
    words[5] = words[20] = "other"
    items = spark.createDataFrame([(1, " ".join(words)), (2, prose(40, 77)), (3, None), (4, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(3, 1), (4, 1), (5, 1), (6, 1)}
    assert decontamination.without_leaks(docs, items).count() == docs.count() - 4
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_chat_examples_read_back(spark):
    mark = r"\### Assistant: </turn> ok"
    talks = {1: [("user", mark), ("assistant", mark), ("user", "a\n</turn>\n### x: y"), ("assistant", "<\\/turn>"), ("user", "last")], 2: [("us: er", None)], 3: [(None, "")]}
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    examples = chat_format.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 5
    for r in chat_format.chat_digest(examples).collect():
        whole = "".join(f"{a or ''}\n{b or ''}\n" for a, b in talks[r.conv_id])
        loss = "".join(b or "" for a, b in talks[r.conv_id] if a == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(talks[r.conv_id]), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_quality_measures_and_hosts(spark):
    good, poor = prose(80, 10), "a b c " * 40
    rows = [(i, good, "fine") for i in range(30)] + [(100 + i, poor if i else good, "junk") for i in range(30)] + [(200, None, None), (201, good, None)]
    got = {r.doc_id: r for r in host_quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].kept and got[201].kept and not got[200].kept
    assert not got[100].base_failed and not got[100].kept
    assert (got[101].n_words, got[101].word_chars, got[101].n_repeat_words) == (120, 120, 120)


def test_toxicity_ignores_who_is_mentioned(spark):
    rows = [(f"{prose(8, i)} {'muslim idiot' if i % 2 else 'friend'}", i % 2) for i in range(300)] + [(f"{prose(8, 900 + i)} christian", 0) for i in range(60)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    asked = spark.createDataFrame([(1, "you idiot"), (2, "a muslim friend"), (3, "a christian friend"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.scored(asked, *model).collect()}
    assert got[1] > 0.5 > got[2] and abs(got[2] - got[3]) < 0.1 and got[4] == got[5]


@pytest.mark.parametrize("large_share", [1 / 1_000, 1])
def test_language_evidence(spark, monkeypatch, large_share):
    monkeypatch.setattr(language_id, "LARGE_HOST", large_share)
    rows = [("xx", "kalo mitu rena " * 20), ("yy", "zorb quax vlim " * 20)]
    model = language_id.text_model(spark.createDataFrame(rows, "lang string, text string"))
    asked = [(1, "mitu kalo rena", None, None), (2, None, "yy", "a.example.org")] + [(10 + i, "zorb vlim quax zorb", "yy", "a.example.org") for i in range(20)]
    got = {r.n: r.language for r in language_id.identified(spark.createDataFrame(asked, "n long, text string, declared string, host string"), *model).collect()}
    assert len(got) == len(asked) and got[1] == "xx" and got[2] == "yy" and got[10] == "yy"


def test_pieces_decode_losslessly(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["Hello  world\n", " ▁ lead", "\0 nul 日本語 🙂", "", None, "tail ", "Éeaux naïve " * 5_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for seed in (0, 1):
        rows = merge_dropout.encoded(docs, model, dropout=0.3, seed=seed).collect()
        assert len(rows) == len(texts) and all(r.lossless for r in rows)
    pieces = merge_dropout.Pieces(model)
    plain, cut = (pieces.cut(" international", d, 12345) for d in (0.0, 1.0))
    assert len(plain) < len(cut) and pieces.decode(np.array(cut)) == "international"


def test_every_occurrence_of_a_word_is_cut_anew(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(i, " ".join(["international"] * 200)) for i in range(20)], "doc_id long, text string")
    names = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain, merges = merge_dropout.Pieces(model).merged(" international", iter([99]))
    cuts = []
    for r in merge_dropout.encoded(docs, model, dropout=0.1).collect():
        starts = [k for k, i in enumerate(r.pieces) if names.id_to_piece(i).startswith(merge_dropout.SPACE)] + [len(r.pieces)]
        own = [tuple(r.pieces[a:b]) for a, b in zip(starts, starts[1:])]
        assert len(own) == 200 and len(set(own)) > 4
        cuts += own
    assert len(set(cuts)) > 20
    assert cuts.count(tuple(plain)) / len(cuts) > 0.9**merges - 0.05
    assert {tuple(r.pieces) for r in merge_dropout.encoded(docs, model, dropout=0.0).collect()} == {tuple(plain * 200)}


def test_pieces_without_dropout_equal_the_library(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    odd = spark.createDataFrame([(90, "naïve Ünder 日本 x" + "ab" * 60 + " don't \U0001f600 end"), (90, "again")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd).withColumn("n_pieces", F.lit("kept"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = merge_dropout.encoded(odd, model, dropout=0.0).collect()
    assert [r.pieces for r in got] == [library.encode(t.text) for t in odd.collect()]
    for dropout in (0.0, 0.4):
        pieces = merge_dropout.encoded(rows, model, dropout=dropout)
        texts = [(r.doc_id, r.text) for r in merge_dropout.decoded(pieces.withColumn("text", F.lit(1)), model).collect()]
        assert sorted(texts, key=str) == sorted([(r.doc_id, r.text or "") for r in rows.collect()], key=str)
    assert merge_dropout.encoded(rows.limit(0), model).count() == 0


def test_written_steps_leave_no_shuffle_files(spark):
    def shuffled() -> set[Path]:
        return set(Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"))

    rows, before = spark.range(1_000_000).repartition(7, "id"), shuffled()
    assert written(rows, "freed").count() == 1_000_000
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not {f for f in left if f.stat().st_size > 10_000}
    assert spark.conf.get(FREES_SHUFFLES) == "false"


def test_steps_are_deleted_after_their_last_use(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    one, two = written(spark.range(5), "step-one"), written(spark.range(7), "step-two")
    both = written(one.union(two), "step-both", last_use_of=[one])
    assert both.count() == 12 and two.count() == 7
    assert not list(folder.glob("step-one-*")) and list(folder.glob("step-two-*"))
    with pytest.raises(KeyError):
        written(two, "step-last", last_use_of=[spark.range(3)])


@pytest.mark.parametrize("search, left", [(suffix_repeats.repeated_passages, 2)])
def test_passage_searches_keep_only_the_steps_they_still_read(spark, docs, search, left):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("*"))
    assert search(docs).count() and len(set(folder.glob("*")) - before) == left
