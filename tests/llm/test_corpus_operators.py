"""Corpus operators on small made-up tables with odd rows, against plain Python readings."""

import itertools
import math
import random

import plain
import pytest
from pyspark.sql import functions as F

from poiweave.llm import queries
from poiweave.llm.bpe_codec import decode_ids, encode_texts
from poiweave.llm.deobfuscation import Restorer
from poiweave.llm.license_scan import TEMPLATES, scan_licenses
from poiweave.llm.line_dedup import drop_repeated_lines
from poiweave.llm.mixture import mix_sources, mixed_documents, source_targets
from poiweave.llm.near_duplicates import without_near_duplicates
from poiweave.llm.quality_outliers import STATISTICS, quality_outliers, text_statistics
from poiweave.llm.token_counts import count_tokens, default_vocabulary, load_tokenizer
from poiweave.llm.top_k import top_k
from poiweave.llm.toxicity import score_toxicity, train_toxicity
from poiweave.llm.url_rules import SITE_RULES, compile_rules, judge_urls

DOCS = "doc_id LONG, text STRING, source STRING"
ODD = [
    None, "", " ", "\n", "a", "  two  words ", "tab\tand hard spaces  x", "\x1c!\x1d? a\x1cb", "don't  <|endoftext|> stop",
    "École İstanbul ΣΣ ẞ", "\U0001f600\U0001f600 ### $$ |", "wörter " * 3000, "x" * 5000, "line\nline\n\nLINE \n line",
]


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices(" \n\tabcAB'1.é　\x1f<|>", k=60)) for _ in range(100)]
    rows = [(i if i % 7 else None, t, "s") for i, t in enumerate(ODD + noise, 1)]
    return rows, spark.createDataFrame(rows, DOCS)


def _same(found, wanted):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, wanted)))


def test_token_counts_equal_whole_encodings(odd):
    rows, docs = odd
    tokenizer = load_tokenizer(open(default_vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    wanted = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    _same(count_tokens(docs).select("doc_id", "n_bytes", "n_tokens").collect(), wanted)


def test_encoding_equals_the_tokenizer_and_decodes(odd):
    rows, docs = odd
    tokenizer = load_tokenizer(open(default_vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    wanted = [(r[0], i, tokenizer.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids, strict=True)]
    _same(decode_ids(encode_texts(docs)).select("doc_id", "ids", "decoded").collect(), wanted)
    _same(encode_texts(docs, lexicon_words=3, decoded=True).select("doc_id", "ids", "decoded").collect(), wanted)


def test_encoding_with_a_vocabulary_that_keeps_blanks(odd):
    rows, docs = odd
    path = default_vocabulary("byte_bpe_50k.json")
    tokenizer = load_tokenizer(open(path, encoding="utf-8").read())
    wanted = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    _same(encode_texts(docs, path).select("doc_id", "ids").collect(), wanted)


def test_text_statistics(odd):
    rows, docs = odd
    _same(text_statistics(docs).select("doc_id", *STATISTICS).collect(), [(i, *plain.statistics(t)) for i, t, _ in rows])


def test_outliers_leave_ordinary_texts_alone(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(50, 300))), "s") for i in range(300)]
    rows += [(1000 + i, " ".join(word() + "###" for _ in range(100)), "s") for i in range(5)]
    judged = quality_outliers(spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {1000 + i for i in range(5)}


def test_outliers_of_rare_languages_are_judged_too(spark):
    """Made-up texts; those of the rare language are too few for a pool of their own."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    text = lambda end="": " ".join(word() + end for _ in range(rng.randint(50, 300)))
    rows = [(i, text(), "s", "en") for i in range(300)] + [(300 + i, text("###" * (i % 2)), "s", "br") for i in range(6)]
    judged = quality_outliers(spark.createDataFrame(rows, DOCS + ", lang STRING"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {301, 303, 305}


def test_repeated_lines(spark):
    long = "This made-up line is repeated in many of the texts"
    rows = [(i, f"own {i}\n  {long.upper() if i % 2 else long}\t\nshort", "s") for i in range(6)]
    rows += [(9, None, "s"), (10, "", "s"), (3, long, "s"), (11, f"{long} only here\n\n", "s"), (None, long, "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("clash"))
    found = drop_repeated_lines(docs)
    _same(found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect(),
          plain.without_repeated_lines([r[:2] for r in rows if r[0] is not None]) + [(None, 1, 1, plain.sha(""))])


def test_source_targets_share_what_limits_leave_over(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 40, None: 300}
    docs = spark.createDataFrame([(1, "w " * n, s) for s, n in sizes.items()], DOCS)
    found = {r.source: r.target for r in source_targets(docs).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], itertools.cycle([5, 2, 1])))
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weight.items() if s not in targets)
        over = [s for s, w in weight.items() if s not in targets and w * level > 2 * sizes[s]]
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    wanted = {s: targets.get(s, w * level) for s, w in weight.items()}
    assert all(math.isclose(found[s], wanted[s]) for s in wanted)


def test_mix_is_repeatable_and_near_its_targets(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 40), rng.choice("abcd")) for i in range(4000)], DOCS)
    one, two = (mix_sources(d).select("doc_id", "copies", "size", "source", "target").collect() for d in (docs, docs.repartition(7)))
    _same(one, two)
    for source in "abcd":
        own = [r for r in one if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) / own[0].target - 1) < 0.08 and max(r.copies for r in own) <= 2
    assert mixed_documents(docs).count() == sum(r.copies for r in one)


def test_top_k_equals_sorting_all_scores(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(150)] + [(i, [0.5] * 6) for i in range(200, 260)]
    ints = spark.createDataFrame([(i, [math.floor(64 * x) for x in v]) for i, v in rows], "id LONG, vector ARRAY<LONG>")
    odd = spark.createDataFrame([(None, [1] * 6), (300, None), (320, [1, None, 1, 1, 1, 1])], ints.schema)
    found = top_k(ints.union(odd), ints.union(odd).where("id % 20 = 0"), 20)
    _same(found.collect(), plain.top_k(rows, 20))
    few = top_k(ints.where("id < 5"), ints.where("id = 0"), 20)
    _same(few.collect(), plain.top_k(rows[:5], 20))


def test_top_k_finds_close_scores_in_a_wide_range(spark):
    """The range of 640,001 scores is no multiple of the steps it is searched in."""
    values = spark.createDataFrame([(1, [182700]), (2, [182703]), (3, [0]), (4, [-320000])], "id LONG, vector ARRAY<LONG>")
    found = top_k(values, spark.createDataFrame([(9, [1])], values.schema), 2)
    _same(found.collect(), [(9, 1, 2, 182703), (9, 2, 1, 182700)])


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://COM/x", "https://a.com", "http://www.example.com/en/1?x#y",
            "http://x.example.com/en/", "http://badexample.com/en/", "http://a.net/es/#", "http://a.net/ES/", "http://n.org?://com/",
            "http://www.spam-farm.org/", "http://www.spam-farmer.org/", "http://a.net/fr/1", "http://a.net/fr/1"]
    rows = [(i, u) for i, u in enumerate(urls)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id LONG, url STRING"), compile_rules(spark)).collect()
    for r in judged:
        host, path = plain.url_parts(r.url)
        rule = plain.site_rule(host, path, SITE_RULES)
        verdict = rule[2] if rule else "block" if "spam-farm." in host else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule and rule[0] + rule[1], verdict)
    assert len(judged) == len(rows)


def test_url_patterns_see_the_whole_url(spark):
    urls = ["http://a.org/go?to=doubleclick.net", "http://a.org/go?to=elsewhere.net", "doubleclick.net/x", "http://a.org/#adult"]
    judged = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING"), compile_rules(spark))
    assert {r.page_id: r.verdict for r in judged.collect()} == {0: "block", 1: "allow", 2: "block", 3: "block"}


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT license", ""), (2, "licensed under cc by-nc 4.0", ""), (3, None, ""),
            (4, "A license to print money was released under the counter.", ""), (5, "word " * 3000, "")]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: "MIT", 2: "CC-BY-NC-4.0", 3: None, 4: None, 5: None}


def test_licenses_inside_longer_texts(spark):
    """Made-up documents around usual notices: wrapped over lines, within a line, and whole licence texts."""
    header = """# This program is free software; you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation; either version %s of the License, or
    # (at your option) any later version."""
    cases = [("GPL-2.0", header % 2), ("GPL-3.0", header % 3),
             ("MIT", "Copyright 2021 Jane Doe. Released under the MIT License. See LICENSE for details."),
             ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
             ("Apache-2.0", "It is licensed under the Apache\nLicense, Version 2.0.")]
    cases += [(name, text) for name, text in TEMPLATES if len(text) > 500]
    assert {"MIT", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= {name for name, _ in cases[5:]}
    around = "Some words about a walk along the river. " * 30
    rows = [(i, f"{around}\n{text}\n{around}", "") for i, (_, text) in enumerate(cases)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}


def test_disguised_words_are_restored(spark):
    """Made-up texts with mild insults, plain in training and disguised in scoring."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ba", "do", "ki", "lu", "me"]) for _ in range(3))
    text = lambda *more: " ".join([word() for _ in range(40)] + list(more))
    rows = [(i, text(*(["idiot", "stupid"] if i % 5 == 0 else [])), "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id LONG, toxic INT")
    model = train_toxicity(spark.createDataFrame(rows, DOCS), labels)
    tests = ["idiot", "1d10t", "$tup1d", "stuuupid", "i d i o t", "s.t.u.p.i.d", "idiot!!", "idiot$$$", "id.iot", "iddiot",
             "idi" + "o" * 60 + "t", "i-d-i" + "." * 60 + "o-t", "", "1234", "b00k", "x" * 5000, "ab1." * 3000]
    scored = score_toxicity(spark.createDataFrame([(i, text(t), "") for i, t in enumerate(tests)] + [(99, None, "")], DOCS), model)
    assert {r.doc_id for r in scored.where("toxicity >= 0.3").collect()} == set(range(12))
    assert isinstance(model.restorer, Restorer)


def test_held_out_toxicity(spark, data_root):
    scored = queries.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic IS NOT NULL")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    toxic = counts[1, 1] + counts.get((1, 0), 0)
    assert counts[1, 1] >= 0.8 * toxic and counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def _judged(pages):
    return judge_urls(pages, compile_rules(pages.sparkSession))


OPERATORS = [count_tokens, encode_texts, drop_repeated_lines, mix_sources, mixed_documents, scan_licenses, quality_outliers,
             without_near_duplicates, _judged]
#: Names that the operators use for columns of their own, in results or on the way there.
CLASHES = ["of", "size", "copies", "scale", "centre", "x", "pool", "best", "at_address", "address", "page", "document", "judged",
           "dropped_from", "dropped_lines", "kept", "n", "line", "ids", "n_words", "token", "url_"]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS + ", lang STRING, url STRING")).count() == 0


@pytest.mark.parametrize("operator", OPERATORS)
def test_clashing_columns_change_nothing(spark, operator):
    """Made-up texts with copies; each result is the same beside columns with an operator's own names."""
    line = "a line that is long enough to count as one and recurs in all texts"
    rows = [(i, f"{line}\n" + f"text {i // 2} has some words of its own " * 3, "s", "en", f"http://a{i}.net/es/") for i in range(12)]
    plain_docs = spark.createDataFrame(rows, DOCS + ", lang STRING, url STRING")
    found = operator(plain_docs.withColumns({c: F.lit("mine") for c in CLASHES}))
    wanted = operator(plain_docs)
    _same(found.select(wanted.columns).collect(), wanted.collect())
    replaced = set(wanted.columns)
    assert all(r[c] == "mine" for r in found.collect() for c in CLASHES if c not in replaced)
