"""Benchmark questions quoted in documents, also with other numbers, names or units.

Words are compared lower-cased and without outer punctuation. Both sides also
become templates, with numbers, names and units replaced by a placeholder of
their type. Windows of plain words and windows of template words are joined by
hash. An item counts as quoted when enough of its windows of either kind occur
in the document and the placeholders are filled consistently: a value that
recurs in the item must be replaced by one value throughout. Plain windows find
copies in capitals or small letters, where names cannot be told from other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import hash_ngrams, hash_trimmed_words, hash_words, text_slices
from ledgerloom.session import ship_package

WINDOW = 8
LEAST_SHARE = 0.5
LEAST_CONSISTENT = 0.75
ITEMS_AT_ONCE = 20_000

NUMBER, NAME, UNIT = 1, 2, 3
NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters mg g kg gram grams kilogram "
    "kilograms pound pounds ounce ounces ton tons ml l litre litres liter liters gallon gallons second seconds minute "
    "minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent degrees"
)

_CORE = np.zeros(256, bool)
_CORE[48:58] = _CORE[65:91] = _CORE[97:123] = _CORE[128:] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:\"'")] = True


def _word_set(words: str) -> np.ndarray:
    return np.sort(hash_words(pa.array([words]), lower=True)[1])


_NUMBER_WORDS, _UNITS = _word_set(NUMBER_WORDS), _word_set(UNITS)


def _trim(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut outer punctuation off; tell numbers by a digit and names by a capital that starts no sentence."""
    place = np.arange(len(raw))
    core = _CORE[raw]
    last = np.maximum.accumulate(np.where(core, place, -1))
    following = np.minimum.accumulate(np.where(core, place, len(raw))[::-1])[::-1]
    inner = (following[starts], last[ends - 1] + 1) if len(starts) else (starts, ends)
    some = inner[0] < inner[1]  # words of punctuation alone stay as they are
    first, end = np.where(some, inner[0], starts), np.where(some, inner[1], ends)
    digits = np.concatenate(([0], np.cumsum((raw >= 48) & (raw < 58))))
    breaks = np.concatenate(([0], np.cumsum(raw == 10)))
    opens = np.ones(len(starts), bool)
    opens[1:] = _SENTENCE_END[raw[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    capital = (raw[first] >= 65) & (raw[first] < 91) & ~opens if len(starts) else opens
    kinds = np.where(digits[end] > digits[first], NUMBER, np.where(capital, NAME, 0)).astype(np.int8)
    return first, end, kinds


def _small_letters(column: pa.Array) -> pa.Array:
    """Lower-case all letters but A-Z, which tell names and are lower-cased when words are hashed."""
    texts = column.to_pylist()
    for k, text in enumerate(texts):
        if text and not text.isascii():
            for letter in set(text):
                if letter > "\x7f" and letter != letter.casefold():
                    texts[k] = texts[k].replace(letter, letter.casefold())
    return pa.array(texts, pa.large_string())


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word offsets of each text, each word's hash, and the hash with typed words made alike."""
    offsets, words, kinds = hash_trimmed_words(_small_letters(column), True, _trim)
    kinds = np.where((kinds != NUMBER) & np.isin(words, _UNITS), UNIT, kinds)
    kinds = np.where(np.isin(words, _NUMBER_WORDS), NUMBER, kinds)
    return offsets, words, np.where(kinds > 0, kinds.astype(np.uint64), words)


@dataclass
class Windows:
    """Windows of one kind of some benchmark items, sorted by hash."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    counts: np.ndarray  # windows of each item

    @classmethod
    def build(cls, keys: list[np.ndarray], places: list[np.ndarray]) -> Windows:
        """From the hashes and places of each item's windows."""
        counts = np.array([len(x) for x in keys], int)
        joined = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        items = np.repeat(np.arange(len(keys)), counts)
        return cls(joined[order], items[order], np.concatenate([*places, np.zeros(0, int)])[order], counts)

    def occurring(self, offsets: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``terms`` windows of these ``lengths`` begin that are held here, and their hashes."""
        marks = np.zeros(1 << 16, bool)  # most windows are told apart by 16 bits
        marks[(self.keys >> np.uint64(48)).astype(int)] = True
        hits, keys = [np.zeros(0, int)], [terms[:0]]
        for n in lengths:
            grams = hash_ngrams(terms, int(n))
            maybe = np.flatnonzero(marks[(grams >> np.uint64(48)).astype(np.int64)])
            maybe = maybe[np.isin(grams[maybe], self.keys)]
            text = np.searchsorted(offsets, maybe, side="right") - 1
            maybe = maybe[maybe + n <= offsets[text + 1]]
            hits.append(maybe)
            keys.append(grams[maybe])
        hit, key = np.concatenate(hits), np.concatenate(keys)
        order = np.argsort(hit, kind="stable")
        return hit[order], key[order]


@dataclass
class BenchmarkIndex:
    """The windows of some benchmark items, of plain words and of template words."""

    ids: list
    words: list[np.ndarray]
    slots: list[np.ndarray]
    lengths: np.ndarray  # words of each item's windows
    plain: Windows
    typed: Windows

    @classmethod
    def build(cls, ids: list, texts: list[str], window: int = WINDOW) -> BenchmarkIndex:
        """An item of fewer words is one window. Windows made mostly of placeholders say little and are held as plain words only."""
        offsets, words, forms = templates(pa.array(texts, pa.string()))
        own, slots, lengths = [], [], []
        plain, typed = ([], []), ([], [])
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            n = int(min(window, end - start))
            slot = forms[start:end] <= UNIT
            own.append(words[start:end])
            slots.append(slot)
            lengths.append(n)
            found = hash_ngrams(words[start:end], n) if n else words[:0]
            plain[0].append(found)
            plain[1].append(np.arange(len(found)))
            held = np.concatenate(([0], np.cumsum(slot)))
            telling = np.flatnonzero(2 * (held[n:] - held[: len(held) - n]) <= n)[: len(found)] if n else np.zeros(0, int)
            typed[0].append(hash_ngrams(forms[start:end], n)[telling] if n else found)
            typed[1].append(telling)
        return cls(ids, own, slots, np.array(lengths, int), Windows.build(*plain), Windows.build(*typed))

    def quoted(self, words: np.ndarray, windows: Windows, at: np.ndarray, key: np.ndarray) -> dict[int, dict]:
        """Items quoted by one document, given those of its windows that occur in ``windows``."""
        low, high = np.searchsorted(windows.keys, key), np.searchsorted(windows.keys, key, side="right")
        spans = high - low
        hit = np.repeat(low - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
        items = windows.items[hit]
        order = np.argsort(items, kind="stable")
        at, items, places = np.repeat(at, spans)[order], items[order], windows.places[hit][order]
        cuts = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        found = {}
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            item = int(items[start])
            least = LEAST_SHARE * windows.counts[item]
            for place, here in self._copies(len(self.words[item]) // 2, places[start:end], at[start:end], least):
                if quote := self._quote(item, len(place) / windows.counts[item], place, here, words):
                    found[item] = quote
                    break
        return found

    @staticmethod
    def _copies(reach: int, places: np.ndarray, at: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ways to lay an item on the document so that at least ``least`` windows match, as places in both.

        A document may hold several texts that resemble the item, so each is
        taken by itself: the windows found at one distance between item and
        document, and for the others the nearest within ``reach`` words, as
        words may be added or missing. The distances that most windows share
        come first. The last way takes each window where it first occurs, for
        items whose parts are scattered.
        """
        if len(np.unique(places)) < least:
            return
        shift = at - places
        order = np.argsort(shift, kind="stable")
        ordered = shift[order]
        shifts, sizes = np.unique(ordered, return_counts=True)
        low, high = np.searchsorted(ordered, shifts - reach), np.searchsorted(ordered, shifts + reach, side="right")
        for k in np.argsort(-sizes, kind="stable"):
            if high[k] - low[k] < least:
                continue
            near = order[low[k] : high[k]]
            near = near[np.lexsort((np.abs(shift[near] - shifts[k]), places[near]))]
            place, first = np.unique(places[near], return_index=True)
            if len(place) >= least:
                yield place, at[near[first]]
        place, first = np.unique(places, return_index=True)
        yield place, at[first]

    def _quote(self, item: int, share: float, place: np.ndarray, here: np.ndarray, words: np.ndarray) -> dict | None:
        """The quote whose windows stand at ``place`` in the item and ``here`` in the document, if it is consistent."""
        n = int(self.lengths[item])
        filled = np.zeros(len(self.words[item]), np.uint64)
        seen = np.zeros(len(filled), bool)
        inside = (place[:, None] + np.arange(n)).ravel()
        filled[inside] = words[(here[:, None] + np.arange(n)).ravel()]
        seen[inside] = True
        slot = seen & self.slots[item]
        values: dict[int, list[int]] = {}
        for value, other in zip(self.words[item][slot].tolist(), filled[slot].tolist(), strict=True):
            values.setdefault(value, []).append(other)
        recurring = [others for others in values.values() if len(others) > 1]
        agreeing = sum(max(map(others.count, others)) for others in recurring)
        if agreeing < LEAST_CONSISTENT * sum(map(len, recurring)):
            return None
        return {
            "item_id": self.ids[item], "share": share, "first_word": int(here.min()), "last_word": int(here.max()) + n - 1,
            "slots": int(slot.sum()), "changed_slots": int((filled != self.words[item])[slot].sum()),
        }


QUOTES = (
    "array<struct<item_id: bigint, share: double, first_word: bigint, last_word: bigint, slots: int, changed_slots: int>>"
)
_QUOTE = pa.struct([
    ("item_id", pa.int64()), ("share", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("slots", pa.int32()), ("changed_slots", pa.int32()),
])


def quoted_items(index: BenchmarkIndex, text: str | Column = "text") -> Column:
    """The items of ``index`` that each text quotes, as an array of structs; empty for a null text."""

    @F.arrow_udf(QUOTES)
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        lengths = np.unique(index.lengths[index.lengths > 0])
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            offsets, words, forms = templates(part.column("text"))
            quotes: list[dict[int, dict]] = [{} for _ in range(len(part))]
            for windows, terms in ((index.plain, words), (index.typed, forms)):
                hit, key = windows.occurring(offsets, terms, lengths)
                cuts = np.searchsorted(hit, offsets)
                for k in np.flatnonzero(np.diff(cuts)):
                    mine = slice(cuts[k], cuts[k + 1])
                    found = index.quoted(words[offsets[k] : offsets[k + 1]], windows, hit[mine] - offsets[k], key[mine])
                    for item, quote in found.items():
                        if item not in quotes[k] or quote["share"] > quotes[k][item]["share"]:  # else the plain one stays
                            quotes[k][item] = quote
            out.extend([found[item] for item in sorted(found)] for found in quotes)
        return pa.array(out, pa.list_(_QUOTE))

    return find(text)


def quotes_of(benchmark: DataFrame, text: str | Column = "text", item_col: str = "item_id", item_text: str = "text") -> (
    Column
):
    """The items of ``benchmark`` that each text quotes, as an array of structs.

    The benchmark is taken in blocks of about ``ITEMS_AT_ONCE`` items, so what
    is sent to the tasks stays small whatever its size. Items without text are
    never quoted, nor is anything quoted by a null or empty document. Repeated
    items are each reported.
    """
    ship_package(benchmark.sparkSession)
    items = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text).alias("text"))
    items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    quotes = F.array().cast(QUOTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = BenchmarkIndex.build([row["id"] for row in rows], [row["text"] for row in rows])
        quotes = quoted_items(index, text) if blocks == 1 else F.concat(quotes, quoted_items(index, text))
    return quotes


def find_quotes(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quotes`` (see :func:`quotes_of`), replacing one of that name."""
    return docs.withColumn("quotes", quotes_of(benchmark, text_col))
