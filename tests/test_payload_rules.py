"""Search text, levels, keyword matches and dead letters checked row by row against the
plain-Python rules, on whole tables."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from skillgauge.plans import bronze
from skillgauge.sources import TableFolder
from tests import bruteforce as bf

FOLDERS = ["sf0.01", "odd"]
DAY = dt.date(2026, 3, 3)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _bronze(spark, folder):
    return [r.asDict() for r in TableFolder(spark, folder).bronze().collect()]


def _keywords(spark, folder):
    return bf.taxonomy_load([r.asDict() for r in TableFolder(spark, folder).taxonomy().collect()])


def test_search_text_parses_back_to_lowered_payload(spark, folder):
    got = bronze.search_text(spark, folder).collect()
    want = Counter(
        (r["file_path"], r["ingestion_timestamp"], json.dumps(bf.lowered(bf.payload_value(r["extracted_content"])), sort_keys=True))
        for r in _bronze(spark, folder)
    )
    have = Counter(
        (r.file_path, r.ingestion_timestamp, json.dumps(json.loads(r.search_text), sort_keys=True))
        for r in got
    )
    assert have == want
    assert all("\n" not in r.search_text for r in got)


def test_seniority_matches_rules(spark, folder):
    got = Counter(
        (r.file_path, r.ingestion_timestamp, r.seniority_level)
        for r in bronze.seniority_classify(spark, folder).collect()
    )
    want = Counter(
        (r["file_path"], r["ingestion_timestamp"], bf.seniority(bf.search_text(r["extracted_content"])))
        for r in _bronze(spark, folder)
    )
    assert got == want


def test_taxonomy_load(spark, folder):
    got = {r.keyword: r.standardized_name for r in bronze.taxonomy_load(spark, folder).collect()}
    assert got == _keywords(spark, folder)


def test_skill_match_matches_substring_search(spark, folder):
    keywords = _keywords(spark, folder)
    want = Counter()
    for r in _bronze(spark, folder):
        for kw, name in bf.matches(bf.search_text(r["extracted_content"]), keywords):
            want[(r["file_name"], r["file_path"], r["ingestion_timestamp"], kw, name)] += 1
    got = Counter(tuple(r) for r in bronze.skill_match(spark, folder).collect())
    assert got == want


def _selected(rows):
    token = DAY.strftime("%Y/%m/%d")
    return [
        r for r in rows
        if r["ingestion_timestamp"].date() == DAY or token in r["file_path"]
    ]


def test_silver_rows_and_dead_letters_of_a_day(spark, folder):
    keywords = _keywords(spark, folder)
    now = dt.datetime(2026, 3, 3, 12, 0)
    silver_want, dead_want = Counter(), Counter()
    for r in _selected(_bronze(spark, folder)):
        text = bf.search_text(r["extracted_content"])
        name = r["file_name"] if r["file_name"] is not None else "UNKNOWN"
        found = bf.matches(text, keywords)
        for _, skill in found:
            silver_want[(name, skill, bf.seniority(text), DAY, now)] += 1
        if not found:
            dead_want[(name, bf.NO_SKILLS, DAY)] += 1
    assert Counter(tuple(r) for r in bronze.silver_rows(spark, folder).collect()) == silver_want
    assert Counter(tuple(r) for r in bronze.dlq_no_skills(spark, folder).collect()) == dead_want
    rec = bronze.silver_dlq_reconciliation(spark, folder).collect()[0]
    assert rec.matched_rows + rec.dead_letters == rec.selected_rows
    assert rec.silver_rows == sum(silver_want.values())
    assert rec.dead_letters == sum(dead_want.values())


def test_strict_dead_letters(spark, folder):
    keywords = _keywords(spark, folder)
    want = Counter()
    for r in _selected(_bronze(spark, folder)):
        name = r["file_name"] if r["file_name"] is not None else "UNKNOWN"
        ok, _ = bf.parse_single(r["extracted_content"])
        if not ok:
            want[(name, "invalid", DAY)] += 1
        elif not bf.matches(bf.search_text(r["extracted_content"]), keywords):
            want[(name, bf.NO_SKILLS, DAY)] += 1
    got = Counter()
    for r in bronze.dlq_errors(spark, folder).collect():
        assert r.error_reason
        reason = r.error_reason if r.error_reason == bf.NO_SKILLS else "invalid"
        got[(r.file_name, reason, r.execution_date)] += 1
    assert got == want


def test_document_profile(spark, folder):
    keywords = _keywords(spark, folder)
    want = Counter()
    for r in set(tuple(sorted(r.items())) for r in _bronze(spark, folder)):
        r = dict(r)
        text = bf.search_text(r["extracted_content"])
        found = bf.matches(text, keywords)
        want[(r["file_path"], r["file_name"], r["ingestion_timestamp"], bf.seniority(text),
              tuple(sorted({n for _, n in found})), len(found))] += 1
    got = Counter(
        (r.file_path, r.file_name, r.ingestion_timestamp, r.seniority_level, tuple(r.skills), r.keyword_matches)
        for r in bronze.document_skill_profile(spark, folder).collect()
    )
    assert got == want


def _latest(rows):
    best = {}
    for r in rows:
        key = (r["ingestion_timestamp"], r["extracted_content"] is not None, r["extracted_content"] or "")
        if r["file_path"] not in best or key > best[r["file_path"]][0]:
            best[r["file_path"]] = (key, r)
    return [v[1] for v in best.values()]


def test_cooccurrence_and_unmatched_terms(spark, folder):
    keywords = _keywords(spark, folder)
    pairs, terms = Counter(), Counter()
    for r in _latest(_bronze(spark, folder)):
        text = bf.search_text(r["extracted_content"])
        names = sorted({n for _, n in bf.matches(text, keywords)})
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                pairs[(a, b)] += 1
        if not names:
            value = bf.lowered(bf.payload_value(r["extracted_content"]))
            found = set()
            for s in bf.string_values(value):
                found |= bf.terms_of(s)
            terms.update(found)
    got = Counter({(r.skill_a, r.skill_b): r.documents for r in bronze.skill_cooccurrence(spark, folder).collect()})
    assert got == pairs
    ranked = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    want_terms = [(t, n, i + 1) for i, (t, n) in enumerate(ranked)]
    got_terms = sorted((r.term, r.documents, r.rank) for r in bronze.unmatched_term_candidates(spark, folder).collect())
    assert got_terms == sorted(want_terms)


def test_coverage_and_approx_documents(spark, folder):
    keywords = _keywords(spark, folder)
    rows = _bronze(spark, folder)
    texts = [bf.search_text(r["extracted_content"]) for r in rows]
    coverage = {kw: sum(1 for t in texts if kw in t) for kw in keywords}
    got = {r.keyword: (r.skill_name, r.matched_rows) for r in bronze.taxonomy_coverage(spark, folder).collect()}
    assert got == {kw: (keywords[kw], n) for kw, n in coverage.items()}
    docs: dict[str, set] = {}
    for r, t in zip(rows, texts):
        for _, name in bf.matches(t, keywords):
            docs.setdefault(name, set()).add(r["file_path"])
    approx = {r.skill_name: r.approx_documents for r in bronze.approx_distinct_documents_per_skill(spark, folder).collect()}
    assert set(approx) == set(docs)
    for name, paths in docs.items():
        assert abs(approx[name] - len(paths)) <= 0.05 * len(paths)


def _smaller(a, b):
    return b if a is None else (a if b is None else min(a, b))


def test_taxonomy_enrich(spark, folder):
    tax = [r.asDict() for r in TableFolder(spark, folder).taxonomy().collect()]
    keywords = bf.taxonomy_load(tax)
    attrs = {}
    for r in tax:
        if r["keyword"] is None:
            continue
        key = (r["keyword"].lower(), r["standardized_name"])
        cat, lang = attrs.get(key, (None, None))
        attrs[key] = (_smaller(cat, r["skill_category"]), _smaller(lang, r["language"]))
    want = Counter()
    for r in _bronze(spark, folder):
        text = bf.search_text(r["extracted_content"])
        for kw, name in bf.matches(text, keywords):
            cat, lang = attrs.get((kw, name), (None, None))
            if lang == "java":
                want[(r["file_path"], r["ingestion_timestamp"], kw, name, cat, lang, bf.version_after(text, kw))] += 1
    got = Counter(tuple(r) for r in bronze.taxonomy_enrich(spark, folder).collect())
    assert got == want


def test_level_distribution(spark, folder):
    want = Counter()
    for r in set(tuple(sorted(r.items())) for r in _bronze(spark, folder)):
        r = dict(r)
        want[(r["ingestion_timestamp"].date(), bf.seniority(bf.search_text(r["extracted_content"])))] += 1
    got = Counter({(r.ingestion_date, r.seniority_level): r.documents for r in bronze.seniority_distribution_daily(spark, folder).collect()})
    assert got == want
