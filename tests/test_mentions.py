"""Articles that mention the entries of trending lists."""

from __future__ import annotations

import pytest

from tidings.operators import trending

TEXTS = {"a": "the red fox ran to the red house", "b": "red", "c": "fox the red", "d": "", "e": "ran to the red fox ran to", "f": "house"}
ENTRIES = ["Red", "the red", "THE RED!", "red fox ran", "ran to the red house", "fox house", "to", "blue", "...", "house the"]


@pytest.mark.parametrize("held_entries", [2, 1000])
def test_entries_are_found_as_unbroken_runs(spark, capsys, held_entries):
    corpus = spark.createDataFrame([(url, text.split()) for url, text in TEXTS.items()] + [("g", None)], "url string, tokens array<string>")
    entries = spark.createDataFrame([(e,) for e in ENTRIES * 2], "entry string")
    found = trending.mentions(entries, corpus, held_entries)
    runs = {e: f" {e.lower().strip('!.')} " for e in ENTRIES if e.strip(".")}
    assert sorted(map(tuple, found.collect())) == sorted((e, url) for e, run in runs.items() for url, text in TEXTS.items() if run in f" {text} ")
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out
