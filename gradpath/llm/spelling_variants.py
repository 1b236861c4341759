"""Groups the spelling variants of a corpus's vocabulary around their most frequent forms.

Two words are near if one edit turns one into the other.  The pairs come from
composing an acceptor of the vocabulary with a one-edit transducer and the
acceptor again.  One edit leaves the first or the last half of a word alone, so
the composition falls apart into many small ones: each begins in the state that
one half reaches, or, for words read backwards, the other half.  Tasks handle
these one after another and send on one row for each word, never the pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.llm.scratch import stored

MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE = 5  # how many times as frequent a form is as its variant
_LETTERS = "[a-zÀ-ÿ]+"


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in ``text`` with A-Z lower-cased, and how often they occur.

    Shorter and rarer words are left out.  A null or empty text has no words;
    repeated rows count again.  Other columns don't matter.
    """
    lower = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    return (
        documents.select(F.explode(F.regexp_extract_all(lower, F.lit(_LETTERS), F.lit(0))).alias("word"))
        .where(F.length("word") >= min_letters)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    )


class Acceptor:
    """The smallest deterministic acceptor of sorted, distinct words.

    ``arcs[s]`` maps each letter to (next state, words before it), so that adding
    up the numbers along a path gives the word's place in the sorted list.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.counts: list[int] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        known: dict[tuple, int] = {}
        open_states: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        letters: list[str] = []

        def close(depth: int) -> None:
            """Gives numbers to the states of the last word below ``depth``."""
            while len(letters) > depth:
                (final,), arcs = open_states.pop()
                open_states[-1][1].append((letters.pop(), self._state(known, final, arcs)))

        for word in words:
            shared = 0
            while shared < min(len(word), len(letters)) and word[shared] == letters[shared]:
                shared += 1
            close(shared)
            for letter in word[shared:]:
                letters.append(letter)
                open_states.append(([False], []))
            open_states[-1][0][0] = True
        close(0)
        (final,), arcs = open_states[0]
        self.start = self._state(known, final, arcs)

    def _state(self, known: dict[tuple, int], final: bool, arcs: list[tuple[str, int]]) -> int:
        state = known.setdefault((final, *arcs), len(known))
        if state == len(self.arcs):
            before, placed = int(final), {}
            for letter, target in arcs:
                placed[letter] = target, before
                before += self.counts[target]
            self.final.append(final)
            self.counts.append(before)
            self.arcs.append(placed)
        return state

    def _common(self, left: int, right: int, without: str = "") -> Iterator[tuple[int, int]]:
        """Places in both states' lists of the words that both accept; the first letter isn't ``without``."""
        todo = [(left, right, 0, 0)]
        while todo:
            left, right, i, j = todo.pop()
            if left == right and not without:
                yield from zip(range(i, i + self.counts[left]), range(j, j + self.counts[left]))
                continue
            if self.final[left] and self.final[right]:
                yield i, j
            others = self.arcs[right]
            for letter, (target, before) in self.arcs[left].items():
                if letter in others and letter != without:
                    other, other_before = others[letter]
                    todo.append((target, other, i + before, j + other_before))
            without = ""

    def _edits(self, state: int) -> list[tuple[int, int]]:
        """Pairs of words from ``state`` on that differ by one edit of their first letter."""
        arcs = self.arcs[state]
        found = [
            (i + before, j + other_before)
            for (target, before), (other, other_before) in combinations(arcs.values(), 2)
            for i, j in self._common(target, other)
        ]
        for letter, (target, before) in arcs.items():  # ``letter`` is put in front
            found += [(i, j + before) for i, j in self._common(state, target, without=letter)]
        return found

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that one edit turns into each other, each once."""
        edits: dict[int, list[tuple[int, int]]] = {}
        todo = [(self.start, 0)]
        while todo:
            state, first = todo.pop()
            if self.counts[state] < 2:
                continue
            if state not in edits:
                edits[state] = self._edits(state)
            yield from ((first + i, first + j) for i, j in edits[state])
            todo += ((target, first + before) for target, before in self.arcs[state].values())


def _near_in_group(backwards: bool, size: int, counts: dict[str, int]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, count of the most frequent one, that word) for words with a common half of ``size`` letters.

    Pairs that belong to another group are left to it.
    """
    rests = {(word[: len(word) - size][::-1] if backwards else word[size:]): word for word in counts}
    ordered = sorted(rests)
    near, best = defaultdict(int), {}
    for i, j in Acceptor(ordered).one_edit_pairs():
        a, b = rests[ordered[i]], rests[ordered[j]]
        shorter = min(len(a), len(b))
        half = shorter // 2
        if (backwards and a[:half] == b[:half]) or size != (shorter - half if backwards else half):
            continue
        for word, other in ((a, b), (b, a)):
            near[word] += 1
            best[word] = min(best.get(word, (0, "")), (-counts[other], other))
    for word, number in near.items():
        yield word, number, -best[word][0], best[word][1]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes rows ordered by group."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("n", pa.int64()), ("other", pa.string())])
    held: list[tuple] = []
    for (backwards, half), group in groupby(rows, key=itemgetter(0, 1)):
        counts = {word: n for _, _, word, n in group}
        if len(counts) > 1:
            held += _near_in_group(backwards, len(half), counts)
        if len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (word, n) with n_near, the number of near words, and the most frequent of them.

    The latter are ``near_n`` and ``near_word``, the first in code-point order if
    several are equally frequent; null for a word without near words.
    """
    # A partner may be one letter shorter, so halves are those of both lengths.
    halves = F.array_distinct(F.flatten(F.array(*(
        F.array(
            F.struct(F.lit(False).alias("backwards"), F.expr(f"left(word, ({size}) div 2)").alias("half")),
            F.struct(F.lit(True).alias("backwards"), F.expr(f"right(word, ({size}) - ({size}) div 2)").alias("half")))
        for size in ("length(word)", "length(word) - 1")))))
    found = (
        vocabulary.select(F.inline(halves), "word", "n")
        .repartition("backwards", "half").sortWithinPartitions("backwards", "half")
        .mapInArrow(_near_words, "word string, near long, n long, other string")
        .groupBy("word").agg(
            F.sum("near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
        .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.other").alias("near_word"))
    )
    return vocabulary.join(found, "word", "left").fillna(0, ["n_near"])


def group_variants(vocabulary: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``vocabulary`` (word, n), whose words are distinct.

    A word's form is its most frequent near word if that is at least
    ``dominance`` times as frequent, else null; ``form_n`` is the form's count.
    Following forms to the last gives the root, the word itself if it has none.
    An empty vocabulary gives an empty table.
    """
    frequent = F.col("near_n") >= dominance * F.col("n")
    words = stored(near_words(stored(vocabulary)).select(
        "word", F.when(frequent, F.col("near_word")).alias("form"), "n", "n_near",
        F.when(frequent, F.col("near_n")).alias("form_n")))
    # Counts grow along the forms, so there are no circles, and each round doubles the steps taken.
    roots = stored(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
