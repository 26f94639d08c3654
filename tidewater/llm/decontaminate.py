"""Find and cut benchmark items in training texts.

Test items are lower-cased and split into words; their words form one suffix
automaton, which is broadcast. Documents stream through it, so each word costs a few
lookups however many items there are, and the automaton tells after every word how
long the run is that some item shares. Runs over the length limit are hits. An item
shorter than that limit counts when all of it is covered.

The items are a set of queries against all documents. They are read in blocks of a
bounded number of words, one automaton and one pass over the documents each, so memory
on the driver and in a task doesn't grow with them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.automaton import SuffixAutomaton
from tidewater.llm.store import edited, in_parts, saved

#: Words of test items in one automaton; a broadcast of about 50 MB at most.
BLOCK_WORDS = 100_000

#: Lower-cases A-Z and blanks every other ASCII character that isn't a letter or digit.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def normal_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_NORMAL).split() if text else []


class ItemMatcher:
    """The windows of a block of test items, and which items have each."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        numbered = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, words in numbered:
            self.automaton.add(words)
        self.windows: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item, words in numbered:
            n = min(width, len(words))
            for state, length in self.automaton.matches(words):
                if length >= n:
                    self.windows[self.automaton.shortened(state, n), n].add(item)
        self.widths = sorted({n for _, n in self.windows})

    def find(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Positions of the words that windows cover, and the items those windows are from."""
        hit: set[int] = set()
        items: set[str] = set()
        if not self.widths or len(words) < self.widths[0]:
            return [], items
        ids = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, ids >= 0, False]))
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.widths[0]].tolist():  # only items' words, enough in a row
            for at, (state, length) in enumerate(self.automaton.matches(ids[start:end].tolist()), start):
                for n in self.widths:
                    if n > length:
                        break
                    if found := self.windows.get((self.automaton.shortened(state, n), n)):
                        hit.update(range(at - n + 1, at + 1))
                        items |= found
        return sorted(hit), items


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words, in blocks; one empty block where there are no items."""
    block, size, any_ = [], 0, False
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        block.append((item, normal_words(text)))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size, any_ = [], 0, True
    if block or not any_:
        yield block


def match_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Where each document repeats ``width`` words in a row of a test item, or a whole shorter item.

    Returns one row for each document: ``row`` (all its columns), ``n_words``, ``hits``
    (positions of the covered words, ascending) and ``items`` (ids of the items found,
    as text). Null texts have no words; items without words are never found. An item
    with a null id still covers words but isn't listed.
    """
    state = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<int>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    for i, block in enumerate(_blocks(items, item_id_col, item_text_col)):
        matcher = docs.sparkSession.sparkContext.broadcast(ItemMatcher(block, width))

        def stream(batches, matcher=matcher):
            for batch in in_parts(batches):
                rows, _, hits, items = batch.columns
                counts = []
                hits, items = hits.to_pylist(), items.to_pylist()
                for k, text in enumerate(rows.field(text_col)):
                    words = normal_words(text.as_py())
                    counts.append(len(words))
                    hit, found = matcher.value.find(words)
                    if hit:
                        hits[k] = sorted({*hits[k], *hit})
                        items[k] = sorted({*items[k], *found} - {None})
                columns = [rows, pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.record_batch(columns, ["row", "n_words", "hits", "items"])

        state = (saved(state, "matched-items") if i else state).mapInArrow(stream, state.schema)
    return state


def cut_words(text: str, positions: list[int]) -> str:
    """The text without those words and what stands between neighbours among them."""
    wanted, kept, end, last = set(positions), [], 0, -2
    for i, word in enumerate(_WORD.finditer(text)):
        if i in wanted:
            if i != last + 1:
                kept.append(text[end : word.start()])
            end, last = word.end(), i
    return "".join([*kept, text[end:]])


def remove_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents, with every run of words that a test item shares cut from the text."""
    return edited(match_test_items(docs, items, text_col, **options), text_col, "hits", cut_words)
