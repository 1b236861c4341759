"""Periodic runs, spelling variants and the URL filter on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gradpath.llm import periodic_runs, spelling_variants, url_filter
from gradpath.llm.textbytes import mix


def _plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Tries every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _repetitive(r: random.Random) -> list[int]:
    words = r.choices(range(r.choice([1, 2, 3, 50])), k=r.choice([0, 1, 11, 12, 13, 40, 150]))
    if words and r.random() < 0.5:
        a = r.randrange(len(words))
        period = 1 + (len(words) - a) // r.randint(2, 9)
        words = [words[k] if k < a else words[a + (k - a) % period] for k in range(len(words))]
    return words


@pytest.mark.parametrize("short_periods", [5, 1024])
def test_runs_equal_a_search_of_all_periods(monkeypatch, short_periods):
    monkeypatch.setattr(periodic_runs, "_SHORT_PERIODS", short_periods)
    r = random.Random(2)
    for _ in range(150):
        documents = [_repetitive(r) for _ in range(r.randint(1, 5))]
        documents += documents[:1]  # copies must not run into each other
        bounds = np.cumsum([0] + [len(x) for x in documents])
        words = mix(np.array([word + 1000 for x in documents for word in x], dtype=np.uint64))
        min_words = r.choice([2, 12, 30])
        expected = [(s + first, n, p) for x, first in zip(documents, bounds.tolist())
                    for s, n, p in _plain_runs(x, min_words)]
        assert [tuple(run) for run in periodic_runs.find_runs(words, bounds, min_words).tolist()] == expected


def test_collapsed_documents(spark):
    loop = "menu home about " * 9
    texts = ["start " + loop + "end", None, "", " \n\t", "x " * 12, "é " * 30, "one two", loop * 400]
    rows = [(k, text, "extra") for k, text in enumerate(texts)] + [(0, texts[0], "again"), (None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    collapsed = periodic_runs.collapse_runs(documents)
    assert collapsed.columns == documents.columns
    found = {row.doc_id: row for row in collapsed.collect()}
    assert found[0].text == "start menu home about end"
    assert [tuple(run) for run in found[0].runs] == [(1, 27, 3)]
    assert [found[k].text for k in range(1, 8)] == ["", "", "", "x", "é", "one two", "menu home about"]
    report = {row.doc_id: row for row in periodic_runs.run_report(collapsed).collect()}
    assert (report[0].n_runs, report[0].start, report[0].length, report[0].exponent_milli) == (1, 1, 27, 9000)
    assert report[6].n_runs == 0 and report[6].start is report[6].period is report[6].exponent_milli is None
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_acceptor_finds_all_pairs_one_edit_apart():
    r = random.Random(3)
    for _ in range(300):
        letters = "abé"[: r.randint(1, 3)]
        words = sorted({"".join(r.choices(letters, k=r.randint(0, 7))) for _ in range(r.randint(0, 40))})
        found = list(spelling_variants.Acceptor(words).one_edit_pairs())
        expected = {frozenset((i, j)) for i in range(len(words)) for j in range(i) if _near(words[i], words[j])}
        assert len(found) == len(expected) and {frozenset(pair) for pair in found} == expected
    spelling_variants.Acceptor(["a" * 50_000, "a" * 50_001])  # no recursion


def test_variants_equal_brute_force(spark):
    r = random.Random(4)
    words = {"".join(r.choices("abcé", k=r.randint(1, 8))) for _ in range(400)} | {"same", "sama", "samb"}
    counts = {word: r.choice([5, 5, 6, 30, 31, 200, 1000, 6000]) for word in words} | {"same": 5, "sama": 30, "samb": 30}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    near = {word: [other for other in counts if other != word and _near(word, other)] for word in counts}

    def form(word: str) -> str | None:
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        return best if best and counts[best] >= 5 * counts[word] else None

    def root(word: str) -> str:
        return root(form(word)) if form(word) else word

    rows = spelling_variants.group_variants(vocabulary).collect()
    assert len(rows) == len(counts)
    for row in rows:
        assert (row.form, row.root, row.n) == (form(row.word), root(row.word), counts[row.word])
        assert (row.n_near, row.form_n) == (len(near[row.word]), counts.get(row.form))
    assert any(row.form and row.root != row.form for row in rows)
    assert spelling_variants.group_variants(vocabulary.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE straße", "x1straße,Élève élève", None, "", "straße " * 40_000, "short"]
    documents = spark.createDataFrame([(text, "extra") for text in texts], "text string, word string")
    found = {row.word: row.n for row in spelling_variants.count_words(documents, min_count=1).collect()}
    assert found == {"straße": 40_003, "strasse": 1}
    letters = re.compile("[a-zÀ-ÿ]+")
    assert letters.findall("Élève") == ["Élève"]  # É keeps its case: five letters, left out above


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filter.fit_url_model(url_filter.labelled_addresses(spark))


def test_rules_go_before_the_model(spark, url_model):
    urls = {
        "http://a.example.net/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://A.Example.NET/de/x": ("a.example.net", "/de/x", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.net": ("x.net", "", None, None),
        "http://x.org/fr/?a=http://y.net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://long.org/" + "a" * 100_000: ("long.org", "/" + "a" * 100_000, None, None),
    }
    pages = spark.createDataFrame([(url, "x", "y") for url in [*urls, None]], "url string, host string, _page string")
    judged = url_filter.judge_urls(pages, url_filter.PAGE_RULES, url_model)
    rows = judged.collect()
    assert len(rows) == len(urls) + 1 and judged.columns == ["url", "_page", "host", "path", "rule", "verdict"]
    for row in rows:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), {}, url_model).count() == 0


def test_model_judges_hosts_it_has_not_seen(spark, url_model):
    unwanted = ["casino-club", "ads-server", "tracking-pixel", "best-pills", "adult-video", "spam-site", "live-bets"]
    wanted = ["gardening", "history-museum", "mountain-news", "the-reader", "choir", "cycling", "national-park"]
    pages = spark.createDataFrame(
        [(f"https://{name}.example.org/en/{k}", name in unwanted) for k, name in enumerate(unwanted + wanted)],
        "url string, unwanted boolean")
    assert not set(unwanted + wanted) & set(url_filter.BLOCKED_NAMES + url_filter.ALLOWED_NAMES)
    judged = url_filter.judge_urls(pages, {}, url_model)
    assert judged.where("unwanted = (verdict = 'block')").count() >= 12
