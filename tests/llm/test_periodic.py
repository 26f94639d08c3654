"""Periodic runs against a search of every period, on small texts made up here."""

from __future__ import annotations

import random
import re

from tidewater.llm.periodic import collapse_repeats


def runs_of_every_period(words: list[str], least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs; a longer period of the same stretch doesn't count."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts() -> list[str | None]:
    """Few different words, so runs of many periods overlap, touch and nest."""
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4 + "a", "ab " * 9000, "x\xa0y " * 7, "a b c d " * 2000 + "e " * 3000]
    for n in [10, 40, 200] * 40:
        words: list[str] = []
        while len(words) < n:
            unit = draw.choices("abc"[: draw.choice([2, 3])], k=draw.randint(1, 14))
            words += (unit * draw.randint(1, 6))[: draw.randint(1, 60)]
        texts.append(" ".join(words))
    return texts


def test_runs_and_kept_words_equal_a_search_of_every_period(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, row long").repartition(3)
    found = {r.row.doc_id: r for r in collapse_repeats(docs).collect()}
    assert len(found) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1000:  # the plain search takes the square of the length
            expected = runs_of_every_period(words)
            assert [tuple(r) for r in found[i].runs] == expected, text
            gone = {j for start, length, period in expected for j in range(start + period, start + length)}
            assert found[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
            total += len(expected)
        assert found[i].n_words == len(words) and found[i].row.runs == "x"
    assert total > 250
    assert [tuple(r) for r in found[8].runs] == [(0, 9000, 1)] and found[8].text == "ab"
    assert [tuple(r) for r in found[10].runs] == [(0, 8000, 4), (8000, 3000, 1)] and found[10].text == "a b c d e"


def test_no_documents(spark):
    assert collapse_repeats(spark.createDataFrame([], "text string, doc_id long")).collect() == []
