"""The corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gradpath.llm import bpe, decontamination, dom, layouts, line_dedup, main_text
from gradpath.llm import passages, quality, substrings, surrogates, token_files

WORD = re.compile("[^\x20\x09-\x0D]+")
ROWS = "doc_id long, text string, source string, line string, mark string"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared lines, ties, nulls, empty and odd ones."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(1, 90))) for _ in range(40)]
    shared = "Shared furniture line of many pages  "
    texts = list(base)
    for text in base[:20]:
        near = text.split(" ")
        near[r.randrange(len(near))] = "changed"
        texts += [text, " ".join(near), f"{shared}\n{text}\n{shared.upper()}"]
    texts += [None, "", " \n\t", "a", "x y z", "\x00" * 70, "ab" * 300, "é" * 120, shared, "\n\n", "one  two \n three"]
    rows = [(k, text) for k, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, base[0]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(key, text, "s" if key and key % 2 else None, "extra", "extra") for key, text in _texts()]
    return spark.createDataFrame(rows, ROWS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], ROWS)


def _known(rows=None) -> dict[int, str]:
    return {key: text or "" for key, text in _texts() if key is not None}


def test_bpe_equals_the_reference_library(documents):
    path = bpe.default_rank_file()
    known = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.BytePairEncoding(path).ranks, special_tokens={})
    rows = bpe.encode_and_decode(documents, path).collect()
    assert len(rows) == len(_texts())
    texts = _known()
    for row in rows:
        if row.doc_id is not None:
            assert row.token_ids == known.encode_ordinary(texts[row.doc_id])
            assert row.decoded == texts[row.doc_id].encode()


def test_bpe_of_very_long_tokens():
    own = bpe.BytePairEncoding(bpe.default_rank_file())
    ids = own.encode_token(("ab" * 20_000).encode())
    known = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=own.ranks, special_tokens={})
    assert ids == known.encode_ordinary("ab" * 20_000)


def test_blocks_round_trip():
    r = np.random.default_rng(0)
    for ids in (r.integers(0, 50_000, 3_000), np.array([7]), r.integers(0, 2**32, 700), np.zeros(600), np.zeros(0)):
        blocks, starts = token_files.pack_ids(ids.astype(np.uint32))
        assert (token_files.unpack_ids(blocks, starts, len(ids)) == ids).all()


def test_token_files_hold_documents_in_order(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, path, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda row: row.start)
    keys = [row.doc_id for row in rows if row.doc_id is not None]
    assert keys == sorted(keys) and len(rows) == len(_texts())
    tokenizer, start, texts = Tokenizer.from_file(path), 0, _known()
    for row in rows:
        assert row.start == start
        start += len(row.token_ids)
        if row.doc_id is not None:
            assert row.token_ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]


def test_end_of_text_in_a_text_is_one_token(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z<|endoftext|>", "two  spaces <|endoftext|>  w", "<| endoftext|>"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(documents, path, str(tmp_path / "ids"))
    found = {row.doc_id: row.token_ids for row in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {k: tokenizer.encode(text, add_special_tokens=False).ids + [2] for k, text in enumerate(texts)}


def test_columns_named_like_an_operators_own(spark, documents):
    own = ["n_lines", "n_words", "kept", "n_entities", "_mark", "_length", "_dropped_lines", "_furniture"]
    rows = documents.withColumns({name: F.lit("mine") for name in own})
    for operator, new in ((line_dedup.deduplicate_lines, {"n_lines"}), (quality.judge_documents, {"n_words", "kept"}),
                          (lambda rows: surrogates.replace_personal_data(rows, "key"), {"n_entities"})):
        result = operator(rows)
        assert len(set(result.columns)) == len(result.columns)
        kept = result.select(*(F.count_if(F.col(name) == "mine").alias(name) for name in own if name not in new)).first()
        assert set(kept) == {len(_texts())}
        assert not new & {name for name, kind in result.dtypes if kind == "string"}


def test_line_dedup_keeps_the_largest_document(documents):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    texts, holders = _known(), collections.defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    for row in line_dedup.deduplicate_lines(documents).where("doc_id is not null").collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or row.doc_id == max(holders[key(x)])]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.line == "extra"


def test_passages_equal_brute_force(documents):
    texts, first = _known(), {}
    words = {doc: WORD.findall(text) for doc, text in texts.items()}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][k : k + 13]), doc)
    for row in passages.remove_repeated_passages(documents).where("doc_id is not null").collect():
        own, gone = words[row.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert row.text == " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))


def test_substrings_equal_brute_force(documents):
    count, size = collections.Counter(), 60
    rows = [(doc, (text or "").encode()) for doc, text in _texts() if doc is not None]
    for _, data in rows:
        count.update(data[k : k + size] for k in range(len(data) - size + 1))
    want = {}
    for doc, data in rows:
        gone = set()
        for k in range(len(data) - size + 1):
            if count[data[k : k + size]] > 1:
                gone |= set(range(k, k + size))
        want[doc] = (bytes(x for k, x in enumerate(data) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    found = substrings.remove_repeated_substrings(documents, size, 12).where("doc_id is not null").collect()
    assert {row.doc_id: (bytes(row.kept), row.n_removed, row.n_spans) for row in found} == want


@pytest.mark.parametrize("group_bytes", [substrings.GROUP_BYTES, 1])
def test_substrings_repeat_far_apart_in_one_batch(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(substrings, "GROUP_BYTES", group_bytes)
    r = random.Random(8)
    letters = lambda n: "".join(r.choices("abcdefghijklmnop", k=n))
    copy, between = letters(3_000), [letters(5 << 19) for _ in range(2)]
    texts = [copy, between[0], copy, between[1], copy + letters(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row.doc_id: row for row in substrings.remove_repeated_substrings(rows).collect()}
    assert [found[k].n_removed for k in range(5)] == [3_000, 0, 3_000, 0, 3_000]
    assert bytes(found[4].kept).decode() == texts[4][3_000:]


def test_quality_finds_furniture_but_spares_copies(spark):
    r = random.Random(2)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))
    menu, copied = prose(60), f"{prose(60)}\n{prose(60)}"
    rows = [(k, f"{menu}\n{prose(10)}", "s") for k in range(60)]
    rows += [(100 + k, copied, "s") for k in range(60)] + [(200, prose(100), "s"), (201, "too short", "s"), (202, None, None)]
    found = {row.doc_id: row for row in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(found[k].kept for k in [*range(60), 201, 202])
    assert all(found[k].kept for k in [*range(100, 160), 200])


def test_quality_removes_furniture_lines_that_stand_together(spark):
    r = random.Random(3)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))
    menu = [prose(8) for _ in range(10)]
    own = {k: [prose(15), prose(15 if k < 60 else 60)] for k in range(70)}
    rows = [(k, "\n".join([*menu[:5], own[k][0], *menu[5:], own[k][1]]), "s") for k in own]
    rows += [(100 + k, rows[0][1], "s") for k in range(200)]  # copies don't hide what the others share
    rows += [(300 + k, f"{menu[0]}\n{prose(60)}", "other") for k in range(3)] + [(None, rows[0][1], "s")]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    texts = {key: text for key, text, _ in rows}
    for row in found:
        same = row.doc_id if row.doc_id is None or row.doc_id < 100 or row.doc_id >= 300 else 0
        shared = same in own
        assert row.text == ("\n".join(own[same]) if shared else texts[row.doc_id])
        assert row.furniture_words == (80 if shared else 0)
        assert not row.base_failed and row.kept == (not shared or same >= 60)


def test_decontamination_checks_slots(spark):
    question = "A farmer named Oskar Brandt sells 12 apples for 30 euros each and then sells 12 more pears to the market"
    texts = [
        question,
        "So. A farmer named Anna Weber sells 7 apples for 55 dollars each and then sells 7 more pears to the market.",
        "A farmer named Anna Weber sells 7 apples for 55 dollars each and then sells 9 more pears to the market",
        "Nothing of the kind is told here, not even by a farmer who sells apples", None, "",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(documents, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 1), (1, 1)}


def test_short_and_number_heavy_items_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "Add 12 and 7 and 30 and 4 and 9 and 11", "Too short", "Which year was it then"]
    texts = ["He asked: what is the capital of France, and left.", "Now add 12 and 7 and 30 and 4 and 9 and 11.",
             "Add 12 and 7 and 30 and 4 and 9 and 12", "What is the capital of Spain? Too short.", "Which year was it", None]
    found = decontamination.find_benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 0), (1, 1)}


def test_surrogates_keep_format_and_identity(spark):
    # All personal data here is made up for the test.
    texts = ["Call Frau Anna Weber: +1 (017) 555-0113, a.weber@mail.example.org.", "Dr. Weber, +1 017 555 0113 or 10.20.30.40",
             "No entities, version 3.0", None, 'token = "' + "0123456789abcdef" * 2 + '"']
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = {row.doc_id: row for row in surrogates.replace_personal_data(rows, "key").collect()}
    assert [found[k].n_entities for k in range(5)] == [3, 3, 0, 0, 1]
    assert found[2].text == texts[2] and found[3].text is None
    match = re.fullmatch(r"Call Frau (\w+) (\w+): (\+\d \(\d{3}\) \d{3}-\d{4}), [a-z]\.[a-z]{5}@\w+\.example\.\w+\.", found[0].text)
    other = re.fullmatch(r"Dr\. (\w+), (\+\d \d{3} \d{3} \d{4}) or \d+\.\d+\.\d+\.\d+", found[1].text)
    assert match[2] == other[1] != "Weber"
    assert re.sub(r"\D", "", match[3]) == re.sub(r"\D", "", other[2]) != "10175550113"


def test_surrogates_follow_a_person_through_a_text(spark):
    # All personal data here is made up for the test.
    texts = [
        "Dr Anna Weber left. Weber said Anna Weber was here, and WEBER signed Weber's note.",
        "John Smith met Frau Lena von Hagen-Roth. Smith left; Lena stayed.",
        "Call 555-123-4567 or 555.123.4567 from 2001:db8::1 or fe80:0:0:0:1:2:3:4.",
        "version 1.2.3.4, 1.2.3.400, order 1234567812345678, at 12:30:45, abc::def, Weber",
        "card 4111 1111 1111 1111, again 4111111111111111",
        "Господин Иван Петров. Петров ушёл.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in surrogates.replace_personal_data(rows, "key").collect()}
    assert [found[k].n_entities for k in range(6)] == [5, 4, 4, 0, 2, 2]
    given, family = re.match(r"Dr (\w+) (\w+) left", found[0].text).groups()
    assert given != "Anna" and family != "Weber" and given[-1] == "a"
    assert found[0].text == (
        texts[0].replace("Anna", given).replace("Weber", family).replace("WEBER", family.upper()))
    match = re.fullmatch(r"(\w+) (\w+) met Frau (\w+) von (\w+)-(\w+)\. (\w+) left; (\w+) stayed\.", found[1].text)
    assert match[2] == match[6] and match[3] == match[7]
    assert not set(match.groups()) & {"John", "Smith", "Lena", "Hagen", "Roth"}
    match = re.fullmatch(r"Call (\d{3})-(\d{3})-(\d{4}) or (\d{3})\.(\d{3})\.(\d{4}) from "
                         r"[\da-f]{4}:[\da-f]{3}::[\da-f] or [\da-f]{4}(?::[\da-f]){7}\.", found[2].text)
    assert match.groups()[:3] == match.groups()[3:] != ("555", "123", "4567")
    assert found[3].text == texts[3]
    numbers = re.fullmatch(r"card ([\d ]{19}), again (\d{16})", found[4].text)
    assert numbers[1].replace(" ", "") == numbers[2] != "4111111111111111"
    assert re.fullmatch(r"Господин [а-яА-Я]+ ([а-яА-Я]+)\. \1 ушёл\.", found[5].text) and "Петров" not in found[5].text
    with pytest.raises(ValueError):
        surrogates.replace_personal_data(rows, "")


def test_main_text_on_layouts_not_trained_on(spark):
    model = main_text.fit_main_text_model(spark, pages=300)
    exact = 0
    for page in layouts.labelled_pages(200, seed=7):
        nodes, runs = dom.parse(page)
        exact += main_text.page_text(model, page) == " ".join(text for owner, text in runs if nodes[owner].label)
    assert exact >= 190
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>a</nav><<p"), (4, "<p>")], "page_id long, html string")
    assert main_text.extract_main_text(pages, model).count() == 4


def test_pages_without_furniture_keep_their_text(spark):
    model = main_text.fit_main_text_model(spark)
    pages = {"<article><p>Hello world</p></article>": "Hello world", "<p>One short line.</p>": "One short line.",
             "Plain text &amp; no tags": "Plain text & no tags",
             "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
             "<article><h1>Title</h1><p>Some words of the article.</p></article><footer>Imprint</footer>":
             "Title Some words of the article."}
    assert {page: main_text.page_text(model, page) for page in pages} == pages


@pytest.mark.parametrize("part", ["<script ", '<a href="', "<!", "<p><b '", "<div></p>", '<a "<a" ', "</script ", "&#"])
def test_broken_pages_are_parsed_in_linear_time(part):
    started = time.perf_counter()
    dom.parse(part * (1_000_000 // len(part)))
    assert time.perf_counter() - started < 10  # a quadratic search takes many minutes
