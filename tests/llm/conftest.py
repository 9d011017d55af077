"""Fixtures that exercise large-table code paths on small test tables."""

import pytest

from rooftree.llm import columns, lexicon, word_units


@pytest.fixture(params=["whole", "in pieces"])
def at_either_granularity(request, monkeypatch):
    """Run a test once with default settings and once with tiny slices and very few broadcast tokens."""
    if request.param == "in pieces":
        monkeypatch.setattr(columns, "SLICE_BYTES", 50)
        monkeypatch.setattr(lexicon, "FREQUENT_TOKENS", 12)
        monkeypatch.setattr(word_units, "HELD_WORDS", 12)
