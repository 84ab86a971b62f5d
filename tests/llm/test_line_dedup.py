"""Repeated lines against a plain count. All texts are made up."""

import random

from skillgauge.llm.line_dedup import repeated_line_bitmaps, without_repeated_lines

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, line string, position int, keep string, version int"


def lowered(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain_result(docs):
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(lowered(line)) >= 20:
                holders.setdefault(lowered(line), set()).add(doc)
    repeated = {key: max(ids, key=lambda n: (n is not None, n)) for key, ids in holders.items() if len(ids) >= 3}
    result = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if repeated.get(lowered(line), doc) == doc]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def made_up(rows):
    return [(doc, text, "x", 1, "y", 2) for doc, text in rows]


def test_lines_kept_in_the_last_document(spark):
    random.seed(4)
    lines = [f"Line number {n} says much the same" for n in range(40)] + ["short", "", "  ", "Ünïcode line is kept whole É"]
    lines += ["exactly twenty chars", "only nineteen chars", "\x0b exactly TWENTY chars\t"]
    docs = []
    for doc in range(60):
        picked = random.choices(lines, k=random.randrange(1, 30)) + [f"This one is in document {doc} only"] * 2
        docs.append((doc, "\n".join(random.choice(["", " ", "\t"]) + random.choice([str, str.upper])(x) for x in picked)))
    everywhere = "This line stands in every document"
    docs = [(doc, f"{text}\n{everywhere}") for doc, text in docs]
    docs += [(100, None), (101, ""), (102, "\n"), (103, everywhere), (104, f"{everywhere}\r\n" * 5_000)]
    docs += [docs[3], docs[3], (5, f"same id, other text\n{everywhere}\n{lines[0]}"), (None, everywhere), (None, f"a\n{lines[1]}")]
    found = without_repeated_lines(spark.createDataFrame(made_up(docs), SCHEMA)).collect()
    assert sorted((tuple(row) for row in found), key=str) == plain_result(docs)


def test_bitmaps_name_only_runs_that_lose_lines(spark):
    line = "A line that three documents have"
    docs = [(1, "\n".join(["x"] * 70 + [line, "y"])), (2, line), (3, line), (4, "z")]
    rows = {row.id: row for row in repeated_line_bitmaps(spark.createDataFrame(made_up(docs), SCHEMA)).collect()}
    assert set(rows) == {1, 2}
    assert [(run.word, run.bits) for run in rows[1].keep] == [(1, ~(1 << 6))]
    assert [(run.word, run.bits) for run in rows[2].keep] == [(0, ~1)] and rows[2].n_dropped == 1


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
