"""Plain-Python versions of the payload, matching and posting rules, used to check the
Spark jobs row by row on whole tables."""

from __future__ import annotations

import json
import re
import unicodedata

NO_SKILLS = "No relevant Java skills detected"
PLACEHOLDER = "[PROCESSED BY API] External processing requested for "
MEDIA = {"mp4", "pdf", "mp3", "doc", "ppt"}


def _reject_constant(name):
    raise ValueError(name)


def parse_single(text):
    """(True, value) when ``text`` is exactly one JSON value, else (False, None)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def payload_value(content):
    if content is None:
        return {"raw_text": "None"}
    ok, value = parse_single(content)
    return value if ok else {"raw_text": content}


def lowered(value):
    if isinstance(value, str):
        return value.lower()
    if isinstance(value, list):
        return [lowered(v) for v in value]
    if isinstance(value, dict):
        return {k.lower(): lowered(v) for k, v in value.items()}
    return value


def search_text(content) -> str:
    return json.dumps(lowered(payload_value(content)), ensure_ascii=False, separators=(",", ":"))


def seniority(text: str) -> str:
    if any(p in text for p in ("senior", "experiencia: 5", "experiencia: 4")):
        return "Senior"
    if any(p in text for p in ("arquitect", "architect")):
        return "Arquitecto"
    return "Junior"


def taxonomy_load(rows) -> dict[str, str]:
    out: dict[str, str] = {}
    for r in rows:
        if r["keyword"] is None or r["standardized_name"] is None:
            continue
        kw = r["keyword"].lower()
        name = r["standardized_name"]
        if kw not in out or name < out[kw]:
            out[kw] = name
    return out


def matches(text: str, keywords: dict[str, str]) -> list[tuple[str, str]]:
    return sorted((kw, name) for kw, name in keywords.items() if kw in text)


def file_ext(name: str) -> str:
    return name.rsplit(".", 1)[1].lower() if "." in name else ""


def is_term_char(c: str) -> bool:
    cat = unicodedata.category(c)
    return cat.startswith("L") or cat == "Nd" or c in "+#"


def terms_of(text: str) -> set[str]:
    found, run = set(), []
    for c in text + " ":
        if is_term_char(c):
            run.append(c)
        else:
            if len(run) >= 2:
                found.add("".join(run))
            run = []
    return found


def string_values(value) -> list[str]:
    if isinstance(value, str):
        return [value]
    if isinstance(value, list):
        return [s for v in value for s in string_values(v)]
    if isinstance(value, dict):
        return [s for v in value.values() for s in string_values(v)]
    return []


def version_after(text: str, keyword: str):
    m = re.search(re.escape(keyword) + r" ?(\d+(?:\.\d+)*)", text)
    return m.group(1) if m else None
