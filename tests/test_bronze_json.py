"""Postings, field profile and media backlog against plain-Python readings of the
payloads."""

import json
import os
from collections import Counter

import pytest

from skillgauge.plans import bronze
from skillgauge.sources import TableFolder
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _rows(spark, folder):
    return [r.asDict() for r in TableFolder(spark, folder).bronze().collect()]


def _string(obj, key):
    v = obj.get(key)
    return v if isinstance(v, str) else None


def test_postings(spark, folder):
    want = Counter()
    for r in _rows(spark, folder):
        ok, value = bf.parse_single(r["extracted_content"])
        if not ok:
            continue
        if isinstance(value, dict) and "titulo" in value:
            items = [(0, value)]
        elif isinstance(value, list):
            items = [(i, v) for i, v in enumerate(value) if isinstance(v, dict) and "titulo" in v]
        else:
            items = []
        for i, item in items:
            exp = item.get("experiencia")
            exp = None if exp is None else (exp if isinstance(exp, str) else json.dumps(exp))
            req = item.get("requisitos")
            req = tuple(x for x in req if isinstance(x, str)) if isinstance(req, list) else None
            want[(r["file_path"], r["ingestion_timestamp"], i, _string(item, "titulo"),
                  _string(item, "empresa"), _string(item, "nivel"), exp, req)] += 1
    got = Counter()
    for r in bronze.bronze_json_query(spark, folder).collect():
        req = tuple(r.requisitos) if r.requisitos is not None else None
        got[(r.file_path, r.ingestion_timestamp, r.item_index, r.titulo, r.empresa, r.nivel,
             r.experiencia, req)] += 1
    def canon(c):
        """Non-string values are compared as JSON values, since spacing is open."""
        out = Counter()
        for k, n in c.items():
            exp = k[6]
            if exp is not None:
                try:
                    exp = json.dumps(json.loads(exp), sort_keys=True)
                except ValueError:
                    pass
            out[k[:6] + (exp,) + k[7:]] += n
        return out
    assert canon(got) == canon(want)


def test_field_profile(spark, folder):
    rows_with, occurrences = Counter(), Counter()
    for r in _rows(spark, folder):
        ok, value = bf.parse_single(r["extracted_content"])
        if not ok:
            continue
        fields = []
        if isinstance(value, dict):
            fields = list(value.keys())
        elif isinstance(value, list):
            fields = ["[]." + k for v in value if isinstance(v, dict) for k in v.keys()]
        occurrences.update(fields)
        rows_with.update(set(fields))
    want = {f: (rows_with[f], occurrences[f]) for f in occurrences}
    got = {r.field: (r.payload_rows, r.occurrences) for r in bronze.bronze_json_field_profile(spark, folder).collect()}
    assert got == want


def test_media_backlog(spark, folder):
    rows, files = Counter(), {}
    for r in _rows(spark, folder):
        ok, value = bf.parse_single(r["extracted_content"])
        if not ok or not isinstance(value, dict):
            continue
        text = value.get("raw_text")
        if not isinstance(text, str) or not text.startswith(bf.PLACEHOLDER):
            continue
        key = (r["ingestion_timestamp"].date(), _string(value, "format"))
        rows[key] += 1
        files.setdefault(key, set()).add(r["file_path"])
    want = {k: (rows[k], len(files[k])) for k in rows}
    got = {(r.ingestion_date, r.format): (r.rows, r.files) for r in bronze.media_backlog(spark, folder).collect()}
    assert got == want
