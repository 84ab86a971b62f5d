"""The operators applied to a folder of tables, against plain loops over the same rows. All texts,
pages and labels are made up for the test."""

import hashlib
import random
import re
import zlib

import pytest

from skillgauge.llm import queries

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
PIECES = ["the", "MIT", "license", "apache", "general", "public", "License", "mit-license", "é", "of", "Haus", "\n", "  ", "9"]


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def is_held_out(number):
    return zlib.crc32(str(number).encode()) % 5 == 0


@pytest.fixture(scope="module")
def tables():
    choose = random.Random(11)
    texts = [" ".join(choose.choices(PIECES, k=choose.randrange(1, 30))) for _ in range(150)]
    texts += [choose.choice([text, text.replace(" ", "  "), text.replace(" ", "\t") + "\n"]) for text in texts[:60]]
    texts += [None, "", " \n", "123 456", texts[0] + " " * 5_000]
    # Every fourth document is marked as toxic and holds a telling word.
    texts = [f"{text} dolt" if n % 4 == 0 and text and n < 150 else text for n, text in enumerate(texts)]
    docs = [(n, text, ["en", "de", None][n % 3], "s", len(text or "")) for n, text in enumerate(texts)]
    hosts = ["example.org", "a.example.org", "badexample.org", "Shop.COM", "x.net", "com", "org.net"]
    paths = ["", "/", "/es/", "/en/1", "/en/12?x=/es/", "/fr/a#b", "/de/", "/de", "?/de/", "#/de/"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [None, "", "example.org/es/", "a://b://c/de/"]
    bodies = ["é" * 50, "x" * 99, "y" * 100, None, "", "z" * 5_000]
    pages = [(n, url, choose.choice(bodies)) for n, url in enumerate(urls)]
    choose.shuffle(pages)
    return docs, pages


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    docs, pages = tables
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{place}/pages.parquet")
    marks = [(n, 1, int(n % 4 == 0 and n < 150)) for n, text, *_ in docs if text]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place


def test_license_phrases_at_every_place(spark, tables, folder):
    found = {row.doc_id: row for row in queries.document_licenses(spark, folder).collect()}
    assert len(found) == len(tables[0])
    for doc_id, text, *_ in tables[0]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(n, label) for n in range(len(words)) for label, phrase in PHRASES.items() if words[n : n + len(phrase)] == phrase]
        starts, labels = [n for n, _ in places], {label for _, label in places}
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None)), text
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_longest_rule_decides_urls(spark, tables, folder):
    found = {row.page_id: row for row in queries.judged_urls(spark, folder).collect()}
    assert len(found) == len(tables[1])
    for page_id, url, _ in tables[1]:
        _, scheme, rest = (url or "").partition("://")
        rest = re.split("[?#]", rest)[0]
        host, slash, path = rest.partition("/")
        host, path = lower(host), slash + path
        fitting = []
        for rule in queries.URL_RULES:
            domain, _, start = rule.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
                fitting.append(rule)
        rule = max(fitting, key=len, default=None)
        row = found[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == queries.URL_RULES[rule] if rule else row.verdict in ("allow", "block")


def test_archived_pages_name_the_first_of_equal_ones(spark, tables, folder):
    first = {}
    for page_id, _, html in sorted(tables[1]):
        first.setdefault(html or "", page_id)
    expected = []
    for page_id, _, html in sorted(tables[1]):
        body = (html or "").encode()
        repeat = len(body) >= 100 and first[html] != page_id
        kind = "revisit" if repeat else "response"
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(), kind, first[html] if repeat else None))
    assert sorted(tuple(row)[:5] for row in queries.archived_pages(spark, folder).collect()) == expected


def test_longest_of_equal_documents_stays(spark, tables, folder):
    groups = {}
    for doc_id, text, *_ in tables[0]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for _, doc_id in group
    ]
    assert sorted(map(tuple, queries.exact_duplicate_documents(spark, folder).collect())) == sorted(expected)


def test_held_out_documents(spark, tables, folder):
    languages = {row.doc_id: row for row in queries.document_languages(spark, folder).collect()}
    toxicity = {row.doc_id: row for row in queries.document_toxicity(spark, folder).collect()}
    assert len(languages) == len(toxicity) == len(tables[0])
    for doc_id, text, *_ in tables[0]:
        language, toxic = languages[doc_id], toxicity[doc_id]
        assert language.held_out == toxic.held_out == is_held_out(doc_id)
        assert (language.lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert language.lang_pred in ("und", "en", "de") and 0 <= language.score <= 1
        assert 0 <= toxic.score <= 1 and toxic.predicted == (toxic.score >= 0.5)
    unseen = [n for n in range(150) if is_held_out(n)]
    assert sum(toxicity[n].predicted == (n % 4 == 0) for n in unseen) >= 0.9 * len(unseen)
