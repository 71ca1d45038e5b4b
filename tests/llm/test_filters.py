"""Filters on built cases and held-out rows. Insults, addresses and numbers are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from candlekit.llm import decontaminate, jobs, language, pii, toxicity, url_filter


def test_benchmark_words_in_any_window(spark, odd, empty, monkeypatch):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([("a", long), ("b", "Tiny Item!"), ("c", None), ("d", "?!"), ("b", "tiny item")], "item_id string, text string")
    texts = {1: f"x {long} y", 2: " ".join(f"w{i}" for i in range(12)), 3: "one tiny, ITEM", 4: None, 5: "z " * 50 + "tiny item", 6: "w3 " + long}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = {1: (22, 20, 1, True), 2: (12, 0, 0, False), 3: (3, 2, 1, True), 4: (0, 0, 0, False), 5: (52, 2, 1, False), 6: (21, 20, 1, True)}
    for most in (500_000, 3):  # one automaton, then several
        monkeypatch.setattr(decontaminate, "WORDS_PER_AUTOMATON", most)
        found = decontaminate.benchmark_matches(docs, items).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found} == expected
        assert [(s.start, s.end) for s in next(r for r in found if r.doc_id == 1).spans] == [(1, 21)]
        assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 4, 5}
        assert decontaminate.drop_contaminated(odd, items).columns == odd.columns
        assert decontaminate.benchmark_matches(empty, items).count() == 0
        cut = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, items).collect()}
        assert cut == {2: texts[2], 4: None, 5: "z " * 49 + "z"}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 6


def test_hit_runs_are_cut_out_of_long_texts(spark, odd):
    plain = "Ä-word, next!\n" * 100
    docs = spark.createDataFrame([(1, f"{plain}(Tiny  ITEM) {plain}tiny item. ")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "tiny item")], "item_id string, text string")
    assert [r.text for r in decontaminate.remove_passages(docs, items).collect()] == [f"{plain[:-2]}) {plain[:-2]}. "]
    same = decontaminate.remove_passages(odd, items)
    assert same.columns == odd.columns and sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))


def test_longest_rule_decides(spark):
    urls = ["http://A.example.org/es/1?x", "https://example.org/en/12", "http://x.com/de/", "http://spam.net/", "http://x.spam.net#a", "http://notspam.net/", None, "no url", "http://", "ftp://u.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org", "/", False), ("example.org", "/es/", True), ("example.org", "/en/1", True), ("com", "/de/", True)]
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, ["spam.net"]).collect()}
    assert [found[i] for i in range(10)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), (None, "block"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}
    clashing = pages.union(pages).selectExpr("page_id", "url", "'own' host", "'own' rule", "1 verdict")
    again = url_filter.judge_urls(clashing, rules, ["spam.net"]).collect()
    assert len(again) == 2 * len(urls) and {(r.page_id, r.rule, r.verdict) for r in again} == {(i, *found[i]) for i in found}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_each_given_rule_has_its_verdict(spark, tmp_path):
    expected = {
        "http://example.org/de/2": ("org/", "allow"), "http://example.org/es/2": ("example.org/es/", "block"),
        "http://a.example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
        "http://spam-farm.example.com/fr/": ("com/fr/", "allow"), "http://example.com/de/": ("com/de/", "block"),
    }
    spark.createDataFrame(list(enumerate(expected)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_blocked_hosts_come_from_a_table(spark, tmp_path):
    urls = ["http://a.unwanted.net/", "http://spam-farm.example.net/", "http://fine.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    blocked = spark.createDataFrame([("Unwanted.net",), (None,)], "host string")
    for given, expected in ((blocked, ["block", "allow", "allow"]), (None, ["allow", "block", "allow"])):
        found = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, str(tmp_path), given).collect()}
        assert [found[i] for i in range(3)] == expected


def test_equal_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda key: 7)
    url_filter.DigestArray.write(str(tmp_path / "rules"), [("a.com", "", True), ("b.com", "", False)])
    rules = url_filter.DigestArray(str(tmp_path / "rules"))
    assert rules.judge(["a.com", "b.com", "c.com"], ["", "", ""]) == [("a.com", True), ("b.com", False), (None, False)]


def test_held_out_languages(spark, sf_dir, odd, empty):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = language.fold("doc_id", 4) == 2
    filters = language.learn_languages(docs.filter(~held_out))
    pairs = language.predict_language(docs.filter(held_out), filters).join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in pairs]) > 0.95
    found = {r.doc_id: r for r in language.predict_language(odd, filters).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {3, 4, 5, 7}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.predict_language(odd, language.learn_languages(empty)).collect()} == {"und"}


def test_learned_contexts_find_other_identifiers(spark, odd, empty):
    texts = [f"their staff contact +1 (988) 555-{2000 + i} now" for i in range(30)]
    texts += ["the staff contact 988/555/7777, now", "the 988/555/8888 now", "é a@b.example 1.2.3.4 1.2.3.999 é 4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert [(s.kind, s.text) for r in found.values() for s in r.learned] == [("phone", "988/555/7777")]
    assert [(s.kind, s.start, s.end) for s in found[32].base] == [("email", 2, 13), ("ip", 14, 21), ("card", 34, 53)]
    assert pii.find_personal_data(odd).count() == odd.count() and pii.find_personal_data(empty).count() == 0


def test_learned_spans_keep_clear_of_fixed_forms(spark):
    texts = [f"their staff contact +1 (988) 555-{2000 + i}, now" for i in range(30)]
    texts += [f"their staff contact +1 (988) 555-{3000 + i} now" for i in range(30)]
    texts += ["the staff contact 1.2.3.999/1.2.3.4 now", "the staff contact 988/555/7777 or", "the staff contact 988.555.7777."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert {i: [s.text for s in r.learned] for i, r in found.items() if r.learned} == {61: ["988/555/7777"], 62: ["988.555.7777"]}
    assert [s.text for s in found[60].base] == ["1.2.3.4"]


def test_more_languages_than_a_mask_has_bits():
    draw = random.Random(6)
    names, texts = [f"l{i:03}" for i in range(130)], {}
    pairs = []
    for i, name in enumerate(names):
        texts[name] = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(12)).encode()
        pairs += [(int(gram), i) for gram in set(language.grams(language._words(texts[name])).tolist())]
    filters = language.LanguageFilters(names, pairs)
    shares = filters.shares([texts[name] for name in names])
    assert shares.argmax(axis=1).tolist() == list(range(130)) and shares.max(axis=1).min() > 0.9


def test_contexts_reach_over_earlier_identifiers(spark):
    texts = [f"Tel +1 (988) 555-{2000 + i} Fax +1 (988) 555-{3000 + i} room {i} contact +1 (988) 555-{4000 + i}" for i in range(30)]
    texts += [f"ref no: A17 a{i}@b.example" for i in range(30)]
    texts += ["Tel 988/555/7777 Fax 988/555/8888", "room 12 contact 988/555/7777", "no: B18 c9(at)b.example", "x 12 fix 988/555/6666"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.text) for s in r.learned] for r in pii.find_personal_data(docs).collect()}
    assert {i: spans for i, spans in found.items() if spans} == {
        60: [("phone", 21, "988/555/8888")], 61: [("phone", 16, "988/555/7777")], 62: [("email", 8, "c9(at)b.example")],
    }


def test_held_out_toxicity(odd, empty):
    draw = random.Random(0)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts, labels = [], []
    for i in range(600):
        words = draw.choices(plain, k=draw.randrange(5, 120))
        labels.append(i % 3 == 0)
        if labels[-1]:
            words[draw.randrange(len(words))] = draw.choice(["jerkface", "dimwit"])
        texts.append(" ".join(words).encode())
    model = toxicity.train(texts[:450], labels[:450])
    assert np.mean((model.scores(texts[450:]) >= 0.5) == np.array(labels[450:])) > 0.95
    late = (" ".join(draw.choices(plain, k=300_000)) + " dimwit").encode()
    assert model.scores([late, texts[1]])[0] > 0.5  # whole texts are read
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)
    assert toxicity.drop_toxic(odd, model).columns == odd.columns and toxicity.drop_toxic(empty, model).count() == 0


def test_parts_of_a_text_have_its_windows():
    draw = random.Random(8)
    for count in (0, 1, 31, 32, 33, 48, 49, 500):
        words = ["".join(draw.choices("abc", k=draw.randrange(1, 9))) for _ in range(count)]
        text = "".join(f"{word}{draw.choice([' ', ', ', '! '])}" for word in words).encode()
        expected = [tuple(words[at : at + toxicity.WINDOW]) for at in toxicity.windows(np.array([count]))[1]]
        for size in (1, 100, 300, 10_000):
            found = []
            for part in toxicity.text_parts(text, size):
                own = part.translate(toxicity.WORD_BYTES).decode().split()
                found += [tuple(own[at : at + toxicity.WINDOW]) for at in toxicity.windows(np.array([len(own)]))[1]]
            assert found == expected


def test_a_text_scores_alike_in_parts_and_whole(monkeypatch):
    draw = random.Random(9)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [" ".join(draw.choices(plain, k=1000) + ["dimwit"] * (i % 2)).encode() for i in range(60)]
    model = toxicity.train(texts, [i % 2 for i in range(60)], epochs=120)
    whole = model.scores(texts)
    monkeypatch.setattr(toxicity, "PART", 3000)
    assert np.allclose(whole, model.scores(texts), atol=1e-5) and ((whole >= 0.5) == [i % 2 for i in range(60)]).all()


def test_phrases_across_a_window_edge_lie_whole_in_another():
    _, start = toxicity.windows(np.array([200]))
    phrase = toxicity.WINDOW // 2 + 1
    for first in range(200 - phrase + 1):
        assert any(start <= first) and (start[start <= first].max() + toxicity.WINDOW >= first + phrase)


@pytest.mark.parametrize("name", ["own", "look", "out", "base"])
def test_gradient_matches_differences(name):
    words = toxicity.Words([b"one two three four", b"two five"])
    net = toxicity.WindowNet(np.unique(words.hash), np.zeros(5))
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    column = np.unique(words.hash, return_inverse=True)[1] + 1
    index = toxicity.window_index(words, column, *toxicity.windows(words.sizes))
    inputs = net.inputs(net.vectors(words, np.unique(words.hash, return_index=True)[1])).astype(float)
    _, kept = net.forward(inputs, index, keep=True)
    g = net.gradient(index, kept, np.ones(2), inputs.shape[2])[0][name].ravel()
    for i in range(min(8, len(g))):
        ends = []
        for step in (1e-2, -2e-2):
            net.p[name].reshape(-1)[i] += step
            ends.append(net.forward(inputs, index)[0].sum())
        net.p[name].reshape(-1)[i] += 1e-2
        assert abs((ends[0] - ends[1]) / 2e-2 - g[i]) < 2e-3
