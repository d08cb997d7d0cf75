"""The corpus operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from patlink.llm import (alignment, byte_pairs, decontamination, divergence, fingerprints, html_text, jaccard_join,
                         language, licenses, personal_data, queries, repeated_windows, signatures, token_files)

ODD_TEXTS = ["", " ", "a  b", "\n\n x", "don't  we'll", " lead", "trail \n", "a <|endoftext|> b", "日本語 テキスト",
             "a" * 3000, "ab" * 700 + " " * 50, "x \x1cy", None]
DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def edited_copies(count: int, seed: int) -> list[tuple[int, str]]:
    """Texts of few different words, most of them earlier ones with up to three words changed."""
    pick = random.Random(seed)
    rows: list[tuple[int, str]] = []
    for i in range(count):
        words = rows[pick.randrange(i)][1].split() if i > 20 and pick.random() < 0.8 else \
            [pick.choice("abcdefgh") for _ in range(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3) if words else 0):
            words[pick.randrange(len(words))] = pick.choice("abcXYZ")
        rows.append((i, " ".join(words)))
    return rows


def test_languages_of_held_out_documents(spark, tables):
    found = queries.predicted_languages(spark, tables).where("held_out")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_language_without_letters_or_references(spark):
    docs = spark.createDataFrame([(1, None), (2, "123 !"), (3, "word")], DOCS)
    assert {r.lang_pred for r in language.identify_language(docs, ()).collect()} == {"und"}
    found = language.identify_language(docs, (("en", "some words here"),)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["und", "und", "en"]


def test_languages_with_many_letters():
    pick = random.Random(6)
    early, late = [chr(c) for c in range(0x3400, 0x3600)], [chr(c) for c in range(0x4E00, 0x5200)]
    first, second = late[::2], late[1::2]
    names = {"many": early, "one": first, "two": second}
    samples = {name: "".join(pick.choices(letters, k=4000)) for name, letters in names.items()}
    texts = ["".join(pick.choices(names[name], k=60)) for name in names]
    assert language.Parser(tuple(samples.items())).predict(texts)["lang_pred"] == list(names)


def test_fingerprints_compare_with_the_next_document(spark):
    rows = edited_copies(60, 1) + [(60, None)]
    found = sorted(fingerprints.compare_edits(spark.createDataFrame(rows, DOCS).repartition(3), parts=4).collect())
    texts = [text or "" for _, text in rows]
    for row, text, after in zip(found, texts, texts[1:] + texts[:1], strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == fingerprints.likeness(fingerprints.signature(text), fingerprints.signature(edited))
    assert fingerprints.compare_edits(spark.createDataFrame([], DOCS), parts=4).count() == 0


@pytest.mark.parametrize("first", [1 << 60, -(1 << 62), (1 << 53) - 20])
def test_next_document_of_large_identifiers(spark, first):
    texts = [f"text {i} of some made-up words " * (1 + i % 3) for i in range(60)]
    docs = spark.createDataFrame([(first + i, text) for i, text in enumerate(texts)] + [(None, "without a key")], DOCS)
    found = {r.doc_id: r for r in fingerprints.compare_edits(docs.repartition(3), parts=4).collect()}
    for i, (text, after) in enumerate(zip(texts, [*texts[1:], "without a key"])):
        cut = len(text) // 4
        row = found[first + i]
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert row.near_next == fingerprints.likeness(fingerprints.signature(text), fingerprints.signature(after))
    assert len(found) == 61


@pytest.mark.parametrize("width", [12, 50])
def test_repeated_windows_equal_brute_force(spark, width):
    rows = edited_copies(200, 2) + [(200, None), (201, "é" * 80), (202, "x" + "é" * 80)]
    first: dict[bytes, int] = {}
    for key, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - width + 1):
            first.setdefault(data[at:at + width], key)
    expected = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            if first[data[at:at + width]] < key:
                gone[at:at + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = repeated_windows.drop_repeats(spark.createDataFrame(rows, DOCS).repartition(5), width).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def groups_of(rows, size: int, percent: int) -> dict:
    """Set sizes and groups from comparing all pairs of shingle sets."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = edited_copies(150, 3) + [(150, None), (151, " \n")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of(rows, 5, 75)


@pytest.mark.parametrize("block", [1000, 2])
def test_signature_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(signatures, "LEADERS", 1)
    rows = edited_copies(150, 5) + [(150, None), (151, " \n")]
    found = signatures.near_copies(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_signature_groups_of_nothing_and_of_repeated_rows(spark):
    assert signatures.near_copies(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e", 1), (7, "A b c d e", 2), (7, "A b c d e", 2), (8, "", 3)], f"{DOCS}, n int")
    found = [tuple(r) for r in signatures.near_copies(docs).collect()]
    assert sorted(found, key=str) == [(7, 2, None, False)] * 2 + [(8, 0, 8, True), (None, 2, None, False)]


@pytest.mark.parametrize("module, groups", [(jaccard_join, "near_duplicates"), (signatures, "near_copies")])
def test_large_groups_are_compared_with_few_leaders(spark, monkeypatch, module, groups):
    pick, rows = random.Random(8), []
    for key in range(80):  # made-up texts: copies of one, each with a word of its own somewhere
        words = [f"w{i}" for i in range(150)]
        words[pick.randrange(150)] = f"own{key}"
        rows.append((key, " ".join(words)))
    sizes, confirmed = [], module.confirmed

    def counted(pairs, *others):
        sizes.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(module, "confirmed", counted)
    found = getattr(module, groups)(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(sizes) <= len(rows)


def test_profiles_never_rule_out_a_link():
    pick = np.random.default_rng(1)
    for _ in range(300):
        pool = np.unique(pick.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2))
        a, b = (np.unique(pick.choice(pool, pick.integers(1, 400))) for _ in range(2))
        if 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b)):
            assert jaccard_join.possible(jaccard_join.profile(a), [jaccard_join.profile(b)], 60) == [0]
            coarse = [jaccard_join.coarser(jaccard_join.profile(x)) for x in (a, b)]
            assert jaccard_join.possible(coarse[0], coarse[1:], 60) == [0]
    close = jaccard_join.profile(np.arange(1000, dtype=np.uint64) << np.uint64(40))
    assert np.frombuffer(close, np.uint8).sum(dtype=int) == 1000


def test_personal_data_of_fixed_shape():
    # Made-up contact details.
    text = "ask a.b@c.example.com_x@y.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (555) 010-9999 +12"
    assert personal_data.listed(personal_data.base_spans(text)) == "email:4:21,email:21:29,ip:42:51,card:53:72,phone:73:90"
    assert personal_data.base_spans("9" * 100_000 + "@" * 1000) == []


def test_fixed_spans_are_no_candidates_in_long_texts():
    # A made-up card number and made-up addresses.
    text = "card 4111 1111 1111 1111, " + "a@example.org " * 2500 + "(555) 010-9999"
    base = personal_data.base_spans(text)
    assert len(base) == 2501
    assert personal_data.candidates(text, base) == [(len(text) - 14, 3, len(text))]


def test_redaction_keeps_clean_texts(spark):
    docs = spark.createDataFrame([(1, "write to me@home.example.org now"), (2, "nothing here"), (3, None)], DOCS)
    found = sorted(personal_data.redact(docs, personal_data.train(docs)).collect())
    assert [r.text for r in found] == ["write to [EMAIL] now", "nothing here", None]


def test_names_of_people_but_not_of_places(spark):
    # Made-up people and places.
    people = ["Maria de la Torre", "Thomas Weber", "Julie Dupont-Moreau", "John Q. Sample"]
    places = ["William Street", "Charles University", "Victoria", "Maria"]
    rows = [(i, f"a letter to {people[i % 4]} about it") for i in range(40)]
    rows += [(100 + i, f"on the way to {places[i % 4]} we met") for i in range(40)] + [(200, None), (201, "")]
    orders = [f"980791576280449{i}" for i in range(10)]
    rows += [(400 + i, f"order {n} came") for i, n in enumerate(orders) if not personal_data.luhn(n)]
    rows += [(300 + i, f"write to user{i}@home.example.org or {i}.1.2.3") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in personal_data.redact(docs, personal_data.train(docs)).collect()}
    assert all(found[i].text == "a letter to [NAME] about it" for i in range(40))
    assert all(found[100 + i].text == rows[40 + i][1] for i in range(40))
    assert all(r.text.startswith("order 9") for i, r in found.items() if i >= 400)
    assert found[200].text is None and found[201].text == ""


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License."), (2, "the apache-license, mit"), (3, None),
                                  (4, licenses.NOTICES["isc"][0])], DOCS)
    rows = [tuple(r)[2:] for r in sorted(licenses.scan_licenses(docs).collect())]
    assert rows[0] == (5, 1, 3, 3, "mit", "mit", 1.0)
    assert rows[1][:5] == (4, 1, 1, 1, "apache") and rows[2] == (0, 0, None, None, "", "", 0.0)
    assert rows[3][5:] == ("isc", 1.0)


def test_places_of_license_notices(spark):
    notice = licenses.NOTICES["bsd"][1]
    docs = spark.createDataFrame([(1, f"one two {notice}{' x' * 20} {notice}"), (2, "none"), (3, None)], DOCS)
    found = [[tuple(x) for x in r.places] for r in sorted(licenses.scan_licenses(docs, places="places").collect())]
    assert found == [[("bsd", 1, 2, 9, 1.0), ("bsd", 1, 30, 37, 1.0)], [], []]


def test_full_licenses_from_a_table(spark):
    pick = random.Random(6)
    full = {label: [pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 3) for _ in range(3000)] for label in "xyz"}
    table = spark.createDataFrame([(label, " ".join(text)) for label, text in full.items()]
                                  + [("x", " ".join(full["x"])), ("none", None), (None, "a b c")], "label string, text string")
    notices = licenses.read_notices(table)
    assert {label: len(texts) for label, texts in notices.items()} == {"x": 1, "y": 1, "z": 1}
    docs = spark.createDataFrame([(1, " ".join(["0"] * 5 + full["y"] + ["0"] * 20)), (2, " ".join(full["z"][500:2900])),
                                  (3, " ".join(full["x"][:300])), (4, licenses.NOTICES["isc"][0]), (5, None)], DOCS)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, places="places", notices=notices).collect()}
    assert [found[i].labels for i in range(1, 6)] == ["y", "z", "", "", ""]
    assert ("y", 0, 5, 3004, 1.0) in [tuple(x) for x in found[1].places] and found[2].score == 0.8


def test_leaks_literal_reworded_and_absent(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("bcdfgaeiou") for _ in range(6)) for _ in range(3000)]
    items = [(i, " ".join(pick.choices(words, k=30))) for i in range(20)]
    filler = [" ".join(pick.choices(words, k=300)) for _ in range(60)]
    reworded = items[1][1].split()
    reworded[3] = reworded[9] = "other"
    docs = [(i, text) for i, text in enumerate(filler)] + [
        (100, f"{filler[0]} {items[0][1].upper()} {filler[1]}"), (101, f"{filler[2]} {' '.join(reworded)}"), (102, None)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(100, 0), (101, 1)}


def test_leaks_in_a_row_and_longer_than_a_stretch(spark):
    pick = random.Random(8)
    words = ["".join(pick.choice("bcdfgaeiou") for _ in range(6)) for _ in range(3000)]
    items = [(i, " ".join(pick.choices(words, k=size))) for i, size in enumerate([15] * 20 + [25] * 10 + [200])]
    filler = [(i, " ".join(pick.choices(words, k=300))) for i in range(60)]
    docs = [*filler, (100, " ".join(text for _, text in items[:30])), (101, f"{filler[0][1]} {items[30][1]} {filler[1][1]}")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    leaks = {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect() if r.leaks}
    assert leaks == {100: set(range(30)), 101: {30}}


def test_paraphrased_leaks_are_found_and_clean_texts_left_alone(spark):
    pick = random.Random(12)
    words = ["".join(pick.choice("bcdfgaeiou") for _ in range(6)) for _ in range(4000)]
    common = words[:40]  # a third of all words, as in usual prose

    def prose(count: int) -> list[str]:
        return [pick.choice(common if pick.random() < 0.35 else words) for _ in range(count)]

    items = [prose(pick.randint(15, 60)) for _ in range(60)]
    rows = [(i, " ".join(prose(300))) for i in range(400)]
    for i, own in enumerate(items):
        reworded, middle = list(own), len(own) // 2
        for at in pick.sample(range(len(own)), round(0.3 * len(own))):
            reworded[at] = pick.choice(words)
        for first, changed in ((1000, reworded), (2000, own[middle:] + own[:middle])):
            rows.append((first + i, " ".join(prose(100) + changed + prose(100))))
    benchmark = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)], "item_id long, text string")
    leaks = {(r.doc_id, x.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
             for x in r.leaks}
    for first in (1000, 2000):
        assert len(leaks & {(first + i, i) for i in range(len(items))}) >= 0.9 * len(items)
    assert all(doc >= 1000 and doc % 1000 == item for doc, item in leaks)


def test_article_without_its_surroundings():
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><article><h1>Title"
            "</h1><p>First <a href=1>link</a>\n &amp; more.<p>Second.<aside>Side</aside><div class='comments'>Nice</div>"
            "</article><div class=\"cookie-notice\">We use cookies</div><footer>(c)</footer></body></html>")
    assert html_text.main_text(page) == "Title\nFirst link & more.\nSecond."
    assert html_text.main_text("") == html_text.main_text("<script>x</script>") == ""


def test_pages_with_elements_left_open():
    text = "<article><h1>Title</h1><p>" + "word " * 40
    for start in ("<head><title>t</title><meta charset=utf-8><script>x</script><body>", "<head><title>t</title>",
                  "<svg class=\"i\"/>", "<button>", "<svg><path d=\"M0\"/>", "<noscript>", "<select>", "<iframe src=x>"):
        assert html_text.main_text(f"{start}{text}<svg><text>a</text></svg>") == "Title\n" + ("word " * 40).strip(), start
    assert html_text.main_text(f"{text}<script>var x = 1;") == "Title\n" + ("word " * 40).strip()


def test_article_parts_under_names_of_surroundings():
    long, short = ("word " * 40).strip(), "It works."
    inside = (f'<h1>Title</h1><p>{long}</p><h2 id="related-work">Related work</h2><p>{long}</p><section id="search"><p>{long}</p>'
              f'<p>{short}</p></section><p>Now <span class="share-price">12</span> dollars</p><div class="share-price">{long}</div>')
    text = "\n".join(["Title", long, "Related work", long, long, short, "Now 12 dollars", long])
    comments = f'<div id="comments" class="comments"><div class="comment"><p class="comment-text">{long}</p></div></div>'
    links = '<div class="related">' + "<p><a href=x>Another page to read</a></p>" * 9 + "</div>"
    for page in (f"<article>{inside}</article>", f'<div class="has-sidebar"><article>{inside}</article></div>',
                 f'<article><div class="has-sidebar">{inside}</div></article>',
                 f'<main>{inside}{comments}{links}<div class="ad">Buy one now</div></main>'):
        assert html_text.main_text(page) == text, page
    wrapped = f'<div class="has-sidebar"><h1>Title</h1>{f"<p>{long}</p>" * 5}</div>'
    assert html_text.main_text(wrapped) == "\n".join(["Title"] + [long] * 5)


@pytest.mark.parametrize("name", ["comments", "sidebar", "ad", "newsletter", "cookie-notice", "notice", "advert", "widget sidebar"])
@pytest.mark.parametrize("words", [10, 36, 120, 600])
def test_surroundings_of_any_length_go(name, words):
    part = f'<div class="{name}"><p>{"other " * words}</p></div>'
    text = ("word " * 40).strip()
    for page in (f"<article><p>{text}</p>{part}<p>{text}</p></article>", f"<article><p>{text}</p><p>{text}</p></article>{part}",
                 f"<body>{part}<p>{text}</p><p>{text}</p></body>"):
        assert html_text.main_text(page) == f"{text}\n{text}"


def test_byte_pairs_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    definition = byte_pairs.read_definition(spark, queries.vocabulary())
    library, own = tokenizers.Tokenizer.from_str(definition), byte_pairs.BytePairs(definition)
    pick = random.Random(6)
    texts = [t for t in ODD_TEXTS if t is not None] + [
        "".join(pick.choice(" \n\tab'é漢1.,- 😀s") for _ in range(pick.randint(1, 40))) for _ in range(1000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_token_files_round_trip(spark, tmp_path):
    rows = list(enumerate(ODD_TEXTS))
    target = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(3), queries.vocabulary(), target, end_id=2)
    own = byte_pairs.BytePairs(byte_pairs.read_definition(spark, queries.vocabulary()))
    start = 0
    for row, text in zip(sorted(token_files.read_token_files(spark, target).collect()), ODD_TEXTS, strict=True):
        assert row.start == start and bytes(row.ids) == own.encode([text or ""])[0] + b"\2\0\0\0"
        start += row.n_tokens
    assert [r.doc_id for r in token_files.read_token_files(spark, target, [3]).collect()] == [3]


def test_pipeline_keeps_columns_until_the_last_stage(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    assert 0 < corpus_pipeline.run(spark, tables).count()


def test_stages_keep_and_drop_the_right_documents(spark, tmp_path):
    # Made-up texts and contact details; the columns beside them have names that the operators use themselves.
    pick = random.Random(9)
    words = ["".join(pick.choice("bcdfgaeiou") for _ in range(6)) for _ in range(3000)]
    texts = {i: " ".join(pick.choices(words, k=80)) for i in range(100)}
    item = " ".join(pick.choices(words, k=30))
    texts |= {100: texts[3], 101: texts[4] + " more", 102: f"{texts[5][:200]} {item} {texts[6][:200]}",
              103: " ".join(pick.choices(words, k=60)) + " me@home.example.org", 104: "12 34", 105: None, 106: ""}
    rows = [(i, text, "aa" if i % 2 else None, 7.5, "own", "mine", -i, "kept") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string, score double, lang_pred string, leaks string, "
                                       "component_id long, redacted_text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    assert left == [texts.keys() - {104, 105, 106}, texts.keys() - {100, 101, 104, 105, 106}] \
        + [texts.keys() - {100, 101, 102, 104, 105, 106}] * 2
    for row in docs.collect():
        text = texts[row.doc_id].replace("me@home.example.org", "[EMAIL]")
        assert tuple(row) == (row.doc_id, text, "aa", 7.5, "own", "mine", -row.doc_id, "kept")


def aligned_one_by_one(texts, coder) -> list[tuple]:
    """The alignment of each text by walking along both token lists, and the links' counts over all texts."""
    tokenizers = pytest.importorskip("tokenizers")
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    made = []
    for text in texts:
        ids = [first.encode(f" {text}", add_special_tokens=False).ids, coder.second.encode(text or "")]
        data = [[table[i] for i in own] for table, own in zip((coder.bytes_a, coder.bytes_b), ids)]
        if not text or any(b"".join(x) != f" {text}".encode() for x in data):
            made.append(([], [], [], Counter()))
            continue
        slices, at, place = [], [0, 0], [0, 0]
        while place[0] < len(ids[0]):
            low = list(place)
            while low == place or at[0] != at[1]:
                side = int(at[1] < at[0])
                at[side] += len(data[side][place[side]])
                place[side] += 1
            slices.append([own[a:b] for own, a, b in zip(ids, low, place)])
        made.append((*ids, slices, Counter((a, b) for own, other in slices for a in own for b in other)))
    counts = Counter(pair for *_, links in made for pair in links)
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(len(a), len(b), len(slices), sum(links.values()), sum(n for x, n in links.items() if counts[x] == most[x[0]]),
             sum(n * counts[x] for x, n in links.items()),
             ";".join("|".join(",".join(map(str, x)) for x in pair) for pair in slices)) for a, b, slices, links in made]


@pytest.mark.parametrize("expanded", [1 << 20, 4])
def test_token_alignment_equals_a_walk_along_both_lists(spark, monkeypatch, expanded):
    monkeypatch.setattr(alignment, "EXPANDED", expanded)
    pick = random.Random(7)
    texts = [*ODD_TEXTS, "a\u2581b", "<s> x", "e\u0301 \u00a0 q", "\x00 a"] + [
        "".join(pick.choice(" \n\tab'é漢1.,- 😀s\u3000") for _ in range(pick.randint(1, 40))) for _ in range(300)]
    files = queries.vocabulary(), queries.vocabulary("piece_bpe_32k.model")
    coder = alignment.Vocabularies(byte_pairs.read_definition(spark, files[0]), alignment.read_model(spark, files[1]))
    expected = aligned_one_by_one(texts, coder)
    for text, row, found in zip(texts, expected, coder.align([text or "" for text in texts]), strict=True):
        assert row[:4] == ((*found[:3], found[5].sum()) if found else (0, 0, 0, 0)), repr(text)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4)
    rows = sorted(alignment.align_tokens(docs, *files).collect())
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == expected
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.n_a else "") for r in rows)


def test_token_alignment_of_nothing_and_of_repeated_rows(spark):
    files = queries.vocabulary(), queries.vocabulary("piece_bpe_32k.model")
    assert alignment.align_tokens(spark.createDataFrame([], DOCS), *files).count() == 0
    docs = spark.createDataFrame([(None, "one two", 1), (None, "one two", 2), (3, None, 3)], f"{DOCS}, n_a int")
    rows = alignment.align_tokens(docs, *files, written=False).collect()
    assert sorted((r.n_a, r.count_sum, r.groups) for r in rows) == [(0, 0, None), (2, 4, None), (2, 4, None)]


def differences(rows, least: int) -> set[tuple]:
    """Every source's shares against all others and its language, term by term."""
    n, n_docs, found = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        n[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    for lang in n_docs:
        kept = [x for x, count in n_docs[lang].items() if count >= least]
        counts = {source: counts for (own, source), counts in n.items() if own == lang}
        usual = sum(counts.values(), Counter())
        share = lambda own: {x: 1 + 10**9 * (own[x] + 5) // (sum(own[y] for y in kept) + 5 * len(kept)) for x in kept}
        shares = {source: share(own) for source, own in counts.items()}
        for source, own in shares.items():
            pairs = [(sum(abs(own[x] - other[x]) for x in kept), name) for name, other in shares.items() if name != source]
            terms = [(own[x] - share(usual)[x], x) for x in kept if counts[source][x] and own[x] > share(usual)[x]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:50 if part == "term" else None]
                found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("least, block", [(3, 7), (30, 1_000_000), (10, 1)])
def test_source_differences_equal_brute_force(spark, least, block):
    pick = random.Random(2)
    words = ["ab", "Ab", "é", "É", "x-y", "z9z", "日本", "the", "of", "Zed"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s3", None, "é"]),
             pick.choice([None, "", " ".join(pick.choices(words[:pick.randint(1, 10)], k=pick.randint(0, 30)))]))
            for _ in range(300)] + [("fr", "a", "x y"), ("fr", "b", ""), ("it", "only", "q")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    assert {tuple(r) for r in divergence.audit_sources(docs, least, block=block).collect()} == differences(rows, least)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
