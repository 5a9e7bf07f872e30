"""Periodic runs against a search over all periods, on made-up texts."""

import numpy as np

from phredflow.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id bigint, text string, runs int, start string"


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            if end > start and length >= max(24, 3 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "ja " * 24, "ja " * 23, "ä ß " * 700, "a b " * 30, "x " * 20 + "y " * 40 + "x " * 20]
    for _ in range(120):
        parts = []
        for _ in range(rng.integers(1, 6)):
            period = [f"w{i}" for i in rng.integers(0, rng.integers(1, 30), rng.integers(1, 60))]
            parts += (period * 5)[: rng.integers(1, 200)]
        texts.append("\t".join(parts[:200]) + "\n" + " ".join(parts[200:]))
    return texts


def test_runs_and_the_text_left(spark):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, text, 1, "s") for i, text in enumerate(texts)]
    result = collapse_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [row.doc_id for row in result] == [row[0] for row in rows]
    some = 0
    for text, row in zip(texts, result):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = plain_runs(words)
        some += len(runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert some > 50


def test_no_documents_give_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
