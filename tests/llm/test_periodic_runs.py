"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from parcelcast.llm.periodic_runs import find_runs, run_report, word_runs


def runs_by_trial(words: list, least_words: int = 24, least_rounds: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing the words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_rounds + 1):
        first = 0
        while first + period < len(words):
            last = first
            while last + period < len(words) and words[last] == words[last + period]:
                last += 1
            length = last + period - first
            if last > first and length >= max(least_words, least_rounds * period):
                found.setdefault((first, length), period)
            first = max(last, first + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences_match_a_search_of_every_period():
    chance = random.Random(3)
    for trial in range(400):
        words = [chance.randrange(chance.randint(1, 3)) for _ in range(chance.randint(1, 50))]
        if trial % 2:
            words += words[: chance.randint(1, 9)] * chance.randint(2, 9) + words[:4]
        for least in ((24, 3), (2, 2), (7, 4)):
            found = [tuple(int(v) for v in run) for run in zip(*word_runs(np.array(words), *least), strict=True)]
            assert found == runs_by_trial(words, *least), (words, least)


def test_runs_and_collapsed_texts_of_documents(spark):
    chance = random.Random(4)
    words = lambda n: [chance.choice("abcdefghijklmnop") + str(chance.randrange(40)) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "a\0b " * 30, "la " * 24, "la " * 23, "é ü " * 12 + "end", "x " * 5000 + "y"]
    for k in range(60):
        round_ = words(chance.randint(1, 12))
        texts.append(chance.choice([" ", "\n", " \t "]).join(words(k) + round_ * chance.randint(2, 8) + round_[:2] + words(5) + round_ * 4))
    rows = [(k, text, "extra") for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string, runs string").repartition(3)
    found = find_runs(frame).collect()
    report = {r["doc_id"]: r for r in run_report(frame).collect()}
    assert len(found) == len(rows) + 2
    for row in found:
        own = (row["document"]["text"] or "").split()
        runs = runs_by_trial(own)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(own) if i not in dropped)
        assert row["collapsed"] == collapsed
        line = report[row["document"]["doc_id"]]
        assert line["n_runs"] == len(runs)
        assert line["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
        assert line["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        assert (line["start"], line["length"], line["period"]) == top
        assert line["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)


def test_an_empty_table_has_no_runs(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
