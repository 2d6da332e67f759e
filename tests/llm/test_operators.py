"""Corpus operators against brute force, the vocabulary's own libraries and held-out labels.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import (
    content_dedup, licences, packing, personal_data, pieces, quality_classifier, quality_rules, toxicity, url_lists,
)
from tessera.llm.tokens import vocabulary_path
from tessera.session import write_and_read

SCHEMA = "doc_id long, text string, row int, h int, node string, size int, score int, line int, n int, value int, ids int"


def _docs(spark, rows):
    """Documents with other columns named like those the operators make."""
    return spark.createDataFrame([(i, t, *[7, 7, "x", *[7] * 6]) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id"), (4, "word " * 30000), (4, "word " * 30000), (5, None)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustrn", k=rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(240):
        text = rng.choices(words, k=80)
        bad = i % 4 == 0
        if bad:
            text[rng.randrange(80)] = "grumblewort"
            text[40:] = [w + "%%%" for w in text[40:]]
        rows.append((i, " ".join(text)))
        labels.append((i, int(not bad), int(bad)))
    return _docs(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("long_run", [1000, 3])
def test_exact_duplicates_match_brute_force(spark, long_run):
    rows = [(i, f"text {i % 7}" + " \n" * (i % 3) + "end") for i in range(60)] + [r for r in ODD if r[0] not in (None, 4)]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in content_dedup.duplicate_groups(_docs(spark, rows), long_run=long_run).collect()} == expected
    kept = content_dedup.drop_duplicates(_docs(spark, ODD), long_run=long_run)
    assert kept.columns == _docs(spark, []).columns and kept.count() == 4


def _near_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_classifiers_tell_held_out_rows_apart(labelled):
    docs, labels = labelled
    known = labels.filter("doc_id % 5 <> 0")
    for scores, label in ((toxicity.toxicity(docs, known), "toxic"), (quality_classifier.quality(docs, known), "quality")):
        held = scores.join(labels, "doc_id").filter("doc_id % 5 = 0").collect()
        right = [r.score for r in held if r[label] == 1]
        assert min(right) > max(r.score for r in held if r[label] == 0)


def test_classifiers_score_odd_rows(spark, labelled):
    docs, labels = labelled
    for operator in (toxicity.toxicity, quality_classifier.quality):
        rows = operator(docs.unionByName(_docs(spark, ODD)), labels).collect()
        assert len(rows) == 240 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert operator(_docs(spark, []), labels).count() == 0


def test_quality_measures_match_brute_force(labelled):
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices("ab \n\té #|\x85\xa0", k=rng.randint(0, 60)))
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert quality_rules.measures(text) == expected
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge(*labelled).collect()}
    assert sum(verdicts[i] == (i % 4 != 0) for i in verdicts) > 0.95 * len(verdicts)


def test_packing_keeps_every_token_within_all_limits(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.choice([0, 1, 5, 30, 300])) for i in range(200)]
    rows += [(200, "one<|endoftext|> two <|endoftext|>"), (None, None)]
    limits = packing.Limits(tokens=128, segments=4, loss_tokens=100)
    found = packing.pack(_docs(spark, rows), vocabulary_path("byte_bpe_50k.tiktoken"), limits).toPandas()
    by_sequence = found.groupby("sequence_id")
    assert by_sequence.length.sum().max() <= 128 and by_sequence.size().max() <= 4 and by_sequence.loss_tokens.sum().max() <= 100
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for i, text in rows[:-1]:
        parts = found[found.doc_id == i].sort_values("start")
        ids = np.concatenate(parts.ids.to_list())
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [zlib.crc32(np.asarray(p, "<u4").tobytes()) for p in parts.ids] == parts.ids_crc32.to_list()


def test_personal_data_forms_and_learned_contexts(spark):
    rows = [(i, f"please call me: +1 (555) 010-{1000 + i} bye") for i in range(30)]
    rows += [(50, "call me: 555-0199x now"), (51, "the 7777777 me"), *ODD[:4]]
    found = {r.doc_id: (r.base, r.spans) for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    assert found[0] == ("phone:16:33", "phone:16:33") and found[50] == ("", "phone:9:18") and found[51] == ("", "")
    text = "a@b.c 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111 or 4111111111111112"
    assert personal_data.joined(personal_data.base_spans(text)) == "email:0:5,ip:6:13,card:27:46"
    assert personal_data.masked(text, {}).startswith("<email> <ip> 1.2.3.999 or <card>")


def test_learned_contexts_find_whole_values(spark):
    rows = [(i, f"call me: +1 (555) 010-{1000 + i} or e-mail: user{i}@example.com") for i in range(30)]
    values = [
        ("call me:", "phone", "(555) 010-1234"), ("call me:", "phone", "01712 345678"), ("call me:", "phone", "555 - 010 - 1234"),
        ("e-mail:", "email", "jane[at]example[dot]com"), ("e-mail:", "email", "jane at example dot com"), ("e-mail:", "email", "jane.doe (at) example.com"),
    ]
    rows += [(100 + i, f"{context} {value}, thanks") for i, (context, _, value) in enumerate(values)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    for i, (context, kind, value) in enumerate(values):
        assert found[100 + i] == f"{kind}:{len(context) + 1}:{len(context) + 1 + len(value)}"
    masked = personal_data.masked("card: 4111 1111 1111 1112 now", {"card:": "card"})
    assert masked == "card: <card> now" and personal_data.masked("call me: 5 of 12", {"me:": "phone"}) == "call me: 5 of 12"


def test_rare_contexts_count_beside_many_common_ones(spark):
    common = "concat_ws(' ', transform(sequence(0, 5), k -> concat('word', id, ' user', k, '@example.com')))"
    docs = spark.range(100_001).selectExpr("id AS doc_id", f"{common} AS text")
    rare = spark.range(5).selectExpr("id AS doc_id", "concat('pager: +1 555 020 100', id) AS text")
    assert personal_data.learn_patterns(docs.unionByName(rare))["pager:"] == "phone"


def test_pieces_match_the_library_and_decode(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    with open(path, "rb") as file:
        proto = pieces.model_pb2.ModelProto.FromString(file.read())
    texts = ["", "  two  spaces\n\tand é😀 ", "straightforward tokenisation of words", "aaaaaaaaaaa"]
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.PieceModel(proto.SerializeToString())
    assert model.encode_batch(texts) == [own.encode(t) for t in texts]
    proto.trainer_spec.model_type = pieces.model_pb2.TrainerSpec.UNIGRAM
    best = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    search = pieces.PieceModel(proto.SerializeToString())
    for word in texts[2].split():  # equal scores may be cut in different ways
        ours, theirs = search.encode_batch([word])[0], best.encode(word)
        assert sum(map(best.get_score, ours)) == pytest.approx(sum(map(best.get_score, theirs)))
    assert all(r.restored for r in pieces.encode(_docs(spark, ODD), path).collect())


def test_licence_notices(spark):
    texts = ["Plain prose here.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "We met under the old bridge."]
    docs = _docs(spark, [*enumerate(texts), (9, None), (None, "")])
    found = licences.find_licences(docs, licences.fit(docs)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(0, 1, "mit"), (1, 0, "cc")]


def test_licence_notices_wrapped_over_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    gpl = (
        " * This program is free software: you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version."
    )
    mpl = (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
        "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    prose = "We met near an old bridge.\nIt rained all day."
    texts = [bsd, gpl, mpl, *[f"{prose}\n{t}\n{prose}" for t in (bsd, gpl, mpl)], bsd.replace("\n", "\n\n"), f"{gpl}\n\n{mpl}"]
    docs = _docs(spark, [*enumerate(texts), (9, prose)])
    found = licences.find_licences(docs, licences.fit(docs.filter("doc_id <> 6"))).collect()  # 6 has two halves, no notice
    expected = [(0, 0, "bsd"), (1, 0, "gpl"), (2, 0, "mpl"), (3, 2, "bsd"), (4, 2, "gpl"), (5, 2, "mpl"), (7, 0, "gpl"), (7, 5, "mpl")]
    assert sorted((r.doc_id, r.line, r.family) for r in found) == expected


def test_licence_headers_that_no_template_states_whole(spark):
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
        "the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"
    )
    lgpl = (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
        "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or any later version."
    )
    isc = (
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    )
    prose = "the ferry left late and nobody on the quay had a ticket for it " * 2000
    texts = [apache, lgpl, isc, f"{prose}{isc}", "The driving license was released under the old rules, version 2.0 of the form."]
    docs = _docs(spark, [*enumerate(texts), (0, prose), (0, apache), (8, prose[:400])])  # id 0 stands for three rows
    model = licences.fit(docs)
    found = sorted((r.doc_id, r.family) for r in licences.find_licences(docs, model).collect())
    assert found == [(0, "apache"), (0, "apache"), (1, "lgpl"), (2, "isc"), (3, "isc")]
    assert licences.find_licences(docs.limit(0), model).count() == 0
    assert licences.find_licences(docs, licences.fit(docs.limit(0))).filter("doc_id = 0").count() == 2


def test_licence_notice_that_a_passage_cuts(spark):
    before = " ".join(["bridge"] * (licences.PASSAGE - 5) + ["by"])  # the first passage ends before "4.0"
    docs = _docs(spark, [(1, f"{before}\nLicensed under CC BY-NC 4.0."), (2, before)])
    assert [(r.doc_id, r.line) for r in licences.find_licences(docs, licences.fit(docs)).collect()] == [(1, 1)]


def test_url_lists_apply_as_of_the_fetch(spark):
    day = [datetime(2024, 1, d) for d in range(1, 10)]
    entries = [
        ("block", "bad.example", "add", day[1]), ("block", "bad.example", "remove", day[4]),
        ("allow", "bad.example/ok", "add", day[1]), ("block", None, "add", day[1]),
    ]
    urls = [("http://www.bad.example/x", 0), ("http://www.bad.example/x", 2), ("http://bad.example/ok/1?a", 2), ("http://bad.example/", 4), (None, 2)]
    captures = spark.createDataFrame([(i, u, day[d]) for i, (u, d) in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(entries, "list_name string, address string, action string, listed_at timestamp")
    assert {r.page_id: r.kept for r in url_lists.filter_captures(captures, lists).collect()} == {0: True, 1: False, 2: True, 3: True, 4: True}


def test_url_lists_match_paths_of_any_depth(spark):
    path = "deep.example/" + "/".join("abcdefghijkl")
    lists = spark.createDataFrame([("block", path, "add", datetime(2024, 1, 1))], "list_name string, address string, action string, listed_at timestamp")
    urls = [f"http://{path}", f"http://{path}/m?n", f"http://{path[:-2]}", "http://deep.example"]
    captures = spark.createDataFrame([(i, u, datetime(2024, 1, 2)) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id: r.kept for r in url_lists.filter_captures(captures, lists).collect()} == {0: False, 1: False, 2: True, 3: True}


def test_pipeline_runs_to_packed_sequences(spark, small_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    assert 0 < packed.select("doc_id").distinct().count() < total
