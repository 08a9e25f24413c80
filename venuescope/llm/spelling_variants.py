"""Grouping of spelling variants: every word's neighbours at one edit.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  With one edit, one half of the word is intact.  So words are dealt by
their halves: each word goes to the group of its first half, where the edit lies
behind it, and to the group of its last half, where it lies before.  Groups that
are still large are halved again: of the part that may hold the edit, one half is
intact too.  This ends with a single open character, so no group stays large,
however many words share a beginning.

A task holds the words of many groups in a pair of FM-indexes, one a direction.
All its searches run side by side: they match the intact half exactly, and then
extend across the other one, allowing one edit, by intervals of suffix ranks.

An edit has one place, the first character at which two words differ, so no pair
is found twice.  As a word may be one longer than its neighbour, words of ``m`` and
``m - 1`` characters are compared in the class ``m``, searching from the longer
ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.sources.sinks import write_table

#: Characters of a word: A to Z, and the letters and signs from À to ÿ.
RUN = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a group may hold before it is halved again, at least as many as can
#: differ in a single place.
GROUP_WORDS = 2000
#: Words that a task's index holds, about.
INDEX_WORDS = 50_000
#: How much commoner the usual form of a word is.
TIMES = 10
#: Forms lead to words at least ``TIMES`` as common: 2 ** 5 steps reach any root.
DOUBLINGS = 5


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id`` and ``run`` for every maximal run of at least ``least`` letters
    in the whole texts of ``docs``, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def _key(start: Column, end: Column) -> Column:
    """What all words of a group share: their class, the open part, and the
    characters before and after it."""
    after = F.substring("word", end - (F.col("longer") - F.length("word")) + 1, F.length("word"))
    return F.xxhash64("longer", start, end, F.substring("word", F.lit(1), start), after)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row once for each half of its open part ``start`` to ``end``; the
    other half belongs to the group's key."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    halves = F.array(*[F.struct(a.alias("start"), b.alias("end")) for a, b in ((F.col("start"), middle), (middle, F.col("end")))])
    halves = F.filter(halves, lambda h: h["start"] < h["end"])
    cut = rows.withColumn("half", F.explode(halves))
    cut = cut.select("word", "n", "longer", F.col("half.start").alias("start"), F.col("half.end").alias("end"), "forwards")
    return cut.withColumn("group", _key(F.col("start"), F.col("end")))


def _groups(words: DataFrame, group_words: int) -> DataFrame:
    """The words by the groups in which they are compared."""
    classes = F.explode(F.array(F.length("word"), F.length("word") + 1))
    whole = words.select("word", "n", classes.alias("longer")).withColumns({"start": F.lit(0), "end": F.col("longer"), "forwards": F.lit(None)})
    rows = _halved(whole).withColumn("forwards", F.col("start") > 0)
    ready = None
    while True:
        rows = write_table(rows, "spelling_groups")
        sizes = rows.groupBy("group").agg(F.count("*").alias("size"), F.max(F.col("end") - F.col("start")).alias("open"))
        large = sizes.where((F.col("size") > group_words) & (F.col("open") > 1)).select("group")
        small = rows.join(large, "group", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            return ready
        rows = _halved(rows.join(large, "group", "left_semi"))


class SuffixRanks:
    """An FM-index over delimited words, searched for many patterns at once.

    A pattern is matched from its last character to its first; the interval
    ``low`` to ``high`` holds the ranks of all suffixes that begin with what is
    matched so far.  The step to the character before needs one binary search in
    the places of each character within the transformed text."""

    def __init__(self, text: np.ndarray, starts: np.ndarray):
        """``text`` holds characters from 1 and a 0 before each word and at the
        end; ``starts`` are the places of the zeros before the words."""
        size = len(text)
        rank = _suffix_ranks(text)
        order = np.empty(size, np.int64)
        order[rank] = np.arange(size)
        before = text[order - 1].astype(np.int64)
        self.size = size
        self.steps = np.sort(before * size + np.arange(size))  # by character, then rank
        self.first = np.searchsorted(self.steps, np.arange(256) * size)
        self.before, self.order = before, order
        self.word = np.full(size, -1)
        self.word[starts] = np.arange(len(starts))
        self.zeros = int((text == 0).sum())

    def extend(self, low: np.ndarray, high: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``character`` before what was matched."""
        character = character.astype(np.int64) * self.size
        return np.searchsorted(self.steps, character + low), np.searchsorted(self.steps, character + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All characters that stand before what was matched: the number of
        the interval, and the character."""
        sizes = high - low
        some = np.flatnonzero(sizes <= 128)
        row = np.repeat(some, sizes[some])
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some]) + low[row]
        found = [np.unique(row * 256 + self.before[place])]
        many = np.flatnonzero(sizes > 128)  # more ranks than characters: ask for each character
        for character in np.flatnonzero(np.diff(self.first, append=self.size)):
            a, b = self.extend(low[many], high[many], np.full(len(many), character))
            found.append(many[b > a] * 256 + character)
        codes = np.concatenate(found)
        return codes >> 8, codes & 255

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each interval matches from its first character on, or -1."""
        a, b = np.searchsorted(self.steps, low), np.searchsorted(self.steps, high)
        place = self.order[self.steps[np.minimum(a, self.size - 1)] % self.size] - 1
        return np.where(b > a, self.word[place], -1)


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of each suffix, by doubling; delimiters count as distinct, the
    earlier one as the lesser."""
    size = len(text)
    rank = np.where(text == 0, np.cumsum(text == 0) - 1, text.astype(np.int64) + size)
    rank = np.unique(rank, return_inverse=True)[1]
    step = 1
    while rank.max() < size - 1:
        after = np.zeros(size, np.int64)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
        step *= 2
    return rank


def _flat(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place within the row for each element of rows of ``lengths``."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _near(characters: np.ndarray, lengths: np.ndarray, queries: np.ndarray, start: np.ndarray, end: np.ndarray, forwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words, the second near the first and no longer.

    ``characters`` and ``lengths`` hold the words.  The first of a pair is a
    word ``queries``, and its edit lies from ``start`` to before ``end``.
    """
    row, place = _flat(lengths)
    ends = np.cumsum(lengths)
    if forwards:  # words are read backwards, so that matching goes forwards
        characters = characters[ends[row] - 1 - place]
    text = np.zeros(len(characters) + len(lengths) + 1, np.uint8)
    text[np.arange(len(characters)) + row + 1] = characters
    starts = ends - lengths + np.arange(len(lengths))
    index = SuffixRanks(text, starts)

    size = lengths[queries]
    last = ends[queries] - 1
    # Exact matches so far, one a query; then those that have had their edit.
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.zeros)
    own, own_low, own_high = (np.zeros(0, np.int64) for _ in range(3))
    found = [np.zeros((2, 0), np.int64)]
    alive = np.arange(len(queries))
    for step in range(int(size.max(initial=0)) + 1):
        done = size[own] == step
        if done.any():
            words = index.whole_words(own_low[done], own_high[done])
            found.append(np.stack([own[done][words >= 0], words[words >= 0]]))
            own, own_low, own_high = own[~done], own_low[~done], own_high[~done]
        alive = alive[size[alive] > step]
        if not len(alive) and not len(own):
            break
        now = characters[last[alive] - step]
        at = step if forwards else size[alive] - 1 - step
        is_open = (at >= start[alive]) & (at < end[alive])
        # In a run of one character, the last one counts as the one left out.
        follows = last[alive] - step + (-1 if forwards else 1)
        has_next = at < size[alive] - 1
        alone = ~has_next | (characters[np.where(has_next, follows, 0)] != now)
        left_out = is_open & alone
        open_rows = np.flatnonzero(is_open)
        branch, character = index.branches(low[alive[open_rows]], high[alive[open_rows]])
        branch = open_rows[branch]
        other = (character != now[branch]) & (character > 0)
        branch, character = alive[branch[other]], character[other]
        replaced = index.extend(low[branch], high[branch], character)
        exact = index.extend(own_low, own_high, characters[last[own] - step])
        gone = alive[left_out]
        moved = index.extend(low[alive], high[alive], now)
        own = np.concatenate([own, gone, branch])
        own_low = np.concatenate([exact[0], low[gone], replaced[0]])
        own_high = np.concatenate([exact[1], high[gone], replaced[1]])
        low[alive], high[alive] = moved
        kept = own_high > own_low
        own, own_low, own_high = own[kept], own_low[kept], own_high[kept]
    pairs = np.concatenate(found, 1)
    return queries[pairs[0]], pairs[1]


def _compare(rows: pa.Table) -> pa.Table:
    """For each word of a task that has near ones there: their number, and the
    commonest of them."""
    packed = rows["word"].combine_chunks().dictionary_encode()
    words, word = packed.dictionary, packed.indices.to_numpy()
    n = np.zeros(len(words), np.int64)
    n[word] = rows["n"].to_numpy()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) for w in words.to_pylist()], np.int64)
    characters = (np.unique(points, return_inverse=True)[1] + 1).astype(np.uint8)
    longer, start, end = (rows[c].to_numpy() for c in ("longer", "start", "end"))
    forwards = rows["forwards"].to_numpy()
    pairs = []
    for way in (True, False):
        some = np.flatnonzero((forwards == way) & (longer == lengths[word]))
        a, b = _near(characters, lengths, word[some], start[some], end[some], way)
        shorter = lengths[b] < lengths[a]  # only the longer word looks for the shorter
        pairs.append(np.stack([np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])]))
    a, b = np.concatenate(pairs, 1)
    by_text = np.empty(len(words), np.int64)
    by_text[np.argsort(np.array(words.to_pylist(), object), kind="stable")] = np.arange(len(words))
    order = np.lexsort((by_text[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({
        "word": words.take(pa.array(a[first])), "n_near": pa.array(np.diff(first, append=len(a))),
        "near": words.take(pa.array(b[first])), "near_n": pa.array(n[b[first]]),
    })


def near_words(words: DataFrame, group_words: int = GROUP_WORDS, index_words: int = INDEX_WORDS) -> DataFrame:
    """For each word that has near ones: ``word``, their number ``n_near``, the
    commonest of them, ``near`` (the first in code-point order on a tie), and its
    count ``near_n``.  ``words`` has distinct words of two characters and more
    from ``RUN`` and their count ``n``."""
    groups = _groups(words, group_words)
    tasks = max(1, -(-groups.count() // index_words))
    # Groups are dealt by hash, so a task's words are near ``index_words``.
    dealt = groups.withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks)))
    found = dealt.groupBy("task").applyInArrow(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.least")).alias("near_n"))


def spelling_variants(runs: DataFrame, least: int = 7, occurrences: int = 2, times: int = TIMES) -> DataFrame:
    """The usual spelling of each word among ``runs`` (column ``run``, one row for
    each occurrence, from the characters of ``RUN``).

    Words are the distinct runs of at least ``least`` characters (two or more)
    with at least ``occurrences``; null runs count for none.  A word's form is its
    commonest near word if that is at least ``times`` as common, and its root the
    word that the forms lead to.  Returns ``word``, ``form`` (or null), ``root``
    (itself without a form), ``n``, ``n_near`` and ``form_n``.
    """
    counted = runs.where(F.length("run") >= least).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    words = write_table(counted.where(F.col("n") >= occurrences), "spelling_words")
    usual = F.col("near_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    )
    found = write_table(found, "spelling_forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):  # each turn doubles the forms followed
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = write_table(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling_roots")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
