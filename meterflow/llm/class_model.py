"""A class-based bigram model: how likely is a text, word by word.

Every word belongs to a class. A text's probability is that of each word's class after the class
before it, times that of the word within its class. The exchange algorithm finds the classes: it
moves one word after another to the class that makes the training texts likeliest.

Words that make up a ten-thousandth of the training tokens are exchanged one after another, while
all rarer ones move together with those that end alike. Then each rarer word is moved by itself to
the class that suits its own neighbours best; tasks do this for all of them at once. Words that the
training texts don't hold have the class of those that end alike.

Counts and classes of words that make up a millionth are sent to all tasks, at most a million of
them; those of rarer words, however many, meet the documents in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import partitions, saved
from meterflow.llm.words import SPACE, hash_words, mix, slices, text_bytes
from meterflow.session import share_package

END = 0
"""Stands for the end of a text, which counts as a token."""
ENDINGS = 256
ALONE, KNOWN = 10_000, 1_000_000
"""Words with at least this fraction of all tokens are exchanged one after another, and are known to all tasks."""
SMOOTHING = 0.1

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _endings(column: pa.Array) -> np.ndarray:
    """The group of each word: a hash of its last two bytes."""
    data, offsets = text_bytes(column)
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut], last[cut - 1] = word[cut], word[cut - 1]
    end = np.flatnonzero(last)
    before = np.where(first[end], 0, _LOWER[data[end - 1]])
    return (mix(_LOWER[data[end]] * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of each token, texts in a row, and where each text's tokens begin.

    Tokens are the words, A-Z in lower case, and one end for each text, whose group is -1.
    """
    hashes, bounds = hash_words(column, lower=True)
    hashes = np.insert(hashes.view(np.int64), bounds[1:], END)
    groups = np.insert(_endings(column), bounds[1:], -1)
    return hashes, groups, bounds + np.arange(len(bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, groups, _ = tokens(part.column("text"))
        words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(groups[first]), pa.array(counts)], ["word", "ending", "n"])


@dataclass
class Lexicon:
    """Frequent words, sorted by hash, with their counts; and which of them are items of their own.

    Items have a class: 0 is the end of a text, then come the ending groups, then words.
    """

    words: np.ndarray
    counts: np.ndarray
    items: np.ndarray

    def look_up(self, hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and count of each token; a count of 0 where the word is not among the frequent ones."""
        if not len(self.words):
            return groups + 1, np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        return np.where(found & (self.items[at] >= 0), self.items[at], groups + 1), np.where(found, self.counts[at], 0)


def _count_pairs(lexicon: Callable[[], Lexicon], items: int, most: int = 4_000_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs // items), pa.array(pairs % items), pa.array(n)], ["a", "b", "n"])

        held, size = [], 0
        for part in slices(batches):
            hashes, groups, bounds = tokens(part.column("text"))
            item, _ = lexicon().look_up(hashes, groups)
            held.append(np.concatenate([[0], item[:-1]]) * items + item)  # what precedes a text is an end, too
            size += len(item)
            if size > most:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return run


def _entropy(x: np.ndarray) -> np.ndarray:
    x = np.maximum(x, 0.0)
    return x * np.log(np.maximum(x, 1.0))


def likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the class pairs and of the words within their classes, less what no exchange changes."""
    return float(_entropy(table).sum() - _entropy(table.sum(0)).sum() - _entropy(table.sum(1)).sum())


def exchange(after: np.ndarray, before: np.ndarray, alone: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each item in turn to its best class, frequent ones first; item 0 keeps its own.

    ``after`` and ``before`` count the classes of each item's neighbours, ``alone`` its pairs with itself.
    Neighbours that have moved are counted in their new class from the next round on.
    """
    many = after.shape[1]
    table = np.zeros((many, many))
    np.add.at(table, classes, after)
    classes, sizes = classes.copy(), after.sum(1)
    for item in np.argsort(-sizes, kind="stable"):
        if item == 0 or not sizes[item]:
            continue
        old, own = classes[item], alone[item]
        right, left = after[item].astype(float), before[item].astype(float)
        right[old] -= own
        left[old] -= own
        table[old] -= right
        table[:, old] -= left
        table[old, old] -= own
        rows, columns, corner = table.sum(1), table.sum(0), np.diag(table)
        gain = (_entropy(table + right) - _entropy(table)).sum(1) + (_entropy(table.T + left) - _entropy(table.T)).sum(1)
        gain += _entropy(corner + right + left + own) - _entropy(corner + right) - _entropy(corner + left) + _entropy(corner)
        gain -= _entropy(rows + right.sum() + own) - _entropy(rows) + _entropy(columns + left.sum() + own) - _entropy(columns)
        gain[0] = -np.inf
        new = int(gain.argmax())
        table[new] += right
        table[:, new] += left
        table[new, new] += own
        classes[item] = new
    return classes


def _contexts(lexicon: Callable[[], Lexicon], classes: np.ndarray, many: int):
    """Where the words without an item of their own occur: the classes before and after them, as one number each time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, groups, _ = tokens(part.column("text"))
            item, _ = lexicon().look_up(hashes, groups)
            group = classes[item]
            context = np.concatenate([[0], group[:-1]]) * many + np.append(group[1:], 0)
            rest = np.flatnonzero((item > 0) & (item <= ENDINGS))
            rest = rest[np.argsort(hashes[rest], kind="stable")]
            word = hashes[rest]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
            bounds = pa.array(np.append(first, len(word)).astype(np.int32))
            lists = pa.ListArray.from_arrays(bounds, pa.array(context[rest].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(group[rest][first].astype(np.int32)), lists], ["word", "class", "contexts"])

    return run


def best_classes(table: np.ndarray, word: np.ndarray, before: np.ndarray, after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The class that suits each word best while all others keep theirs.

    ``table`` counts the pairs of classes. Each occurrence has its ``word``, an index into the present
    ``classes`` in ascending order, and the classes before and after it. Every word occurs.
    """
    many, place = len(table), np.arange(len(classes))
    size = np.bincount(word)
    gain = np.zeros((len(classes), many))
    for neighbour, counts in ((after, table), (before, table.T)):
        pairs, times = np.unique(word * many + neighbour, return_counts=True)
        of, near = np.divmod(pairs, many)
        # few different counts occur, so that each is worked out once for all classes
        kinds, kind = np.unique(times * many + near, return_inverse=True)
        there = counts[:, kinds % many].T
        added = (_entropy(there + (kinds // many)[:, None]) - _entropy(there))[kind]
        own = classes[of]  # whose counts already hold the word
        added[np.arange(len(of)), own] = _entropy(counts[own, near]) - _entropy(counts[own, near] - times)
        sizes = counts.sum(1)
        grown = _entropy(sizes + size[:, None]) - _entropy(sizes)
        grown[place, classes] = _entropy(sizes[classes]) - _entropy(sizes[classes] - size)
        gain += np.add.reduceat(added, np.searchsorted(of, place)) - grown
    gain[:, 0] = -np.inf
    return gain.argmax(1)


def _whole_words(batches: Iterator[pa.RecordBatch], most: int = 1000) -> Iterator[pa.Table]:
    """Rows that are sorted by word, in pieces of about ``most`` rows that cut no word in two."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, len(whole), most):
            batch = whole.slice(at, most)
            word = batch.column("word").to_numpy()
            last = int(np.searchsorted(word, word[-1]))
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            elif held and held[-1].column("word")[0].as_py() != word[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _move_words(table: Callable[[], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_words(batches):
            words, first, row_word = np.unique(rows.column("word").to_numpy(), return_index=True, return_inverse=True)
            contexts = rows.column("contexts").combine_chunks()
            word = np.repeat(row_word, pc.list_value_length(contexts).to_numpy())
            before, after = np.divmod(contexts.flatten().to_numpy().astype(np.int64), len(table()))
            moved = best_classes(table(), word, before, after, rows.column("class").to_numpy()[first])
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(word)), pa.array(moved.astype(np.int32))], ["word", "n", "class"])

    return run


def _count_class_pairs(lexicon: Callable[[], Lexicon], classes: Callable[[], np.ndarray], many: int):
    """How often classes follow each other. A class is -1 where it must be looked up: that of word ``a``, and then of ``b``."""

    def rows(a, b, before, after, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([a, b, *(pa.array(x.astype(np.int32)) for x in (before, after)), pa.array(n)], ["a", "b", "before", "after", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(many * many, np.int64)
        for part in slices(batches):
            hashes, groups, _ = tokens(part.column("text"))
            item, count = lexicon().look_up(hashes, groups)
            after = np.where(count > 0, classes()[item], -1)
            before, word_before = np.concatenate([[0], after[:-1]]), np.concatenate([[END], hashes[:-1]])
            table += np.bincount((before * many + after)[(before >= 0) & (after >= 0)], minlength=many * many)
            rare = np.flatnonzero((before < 0) | (after < 0))
            before, after = before[rare], after[rare]
            a = pa.array(np.where(before < 0, word_before[rare], hashes[rare]))
            b = pa.array(hashes[rare], mask=(before >= 0) | (after >= 0))
            yield rows(a, b, before, after, np.ones(len(rare), np.int64))
        found = np.flatnonzero(table)
        none = pa.nulls(len(found), pa.int64())
        yield rows(none, none, found // many, found % many, table[found])

    return run


def _class_table(counted: DataFrame, rare: DataFrame, many: int) -> np.ndarray:
    """The counts of ``_count_class_pairs`` by class before and class, with the classes of rare words."""
    before, after, found = F.col("before"), F.col("after"), F.col("class")
    for word in "ab":
        known = counted.join(rare.select(F.col("word").alias(word), "class"), word, "left").select(
            "b", F.when(before < 0, found).otherwise(before).alias("before"), F.when((before >= 0) & (after < 0), found).otherwise(after).alias("after"), "n"
        )
        counted = known.groupBy("b", "before", "after").agg(F.sum("n").alias("n"))
    table = np.zeros((many, many))
    sums = counted.groupBy("before", "after").agg(F.sum("n").alias("n")).toArrow()
    table[sums.column("before").to_numpy(), sums.column("after").to_numpy()] = sums.column("n").to_numpy()
    return table


def _neighbours(pairs: DataFrame, classes: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each item has a neighbour of each class after and before it: a table no larger than items by classes."""
    spark = pairs.sparkSession
    known = F.broadcast(spark.createDataFrame([(i, int(c)) for i, c in enumerate(classes)], "other long, class int"))
    sides = F.array(*(F.struct(F.col(x).alias("item"), F.col(y).alias("other"), F.lit(k).alias("side")) for k, (x, y) in enumerate(("ab", "ba"))))
    rows = pairs.select(F.explode(sides).alias("s"), "n").select("s.*", "n").join(known, "other")
    found = rows.groupBy("item", "side", "class").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((2, len(classes), many))
    item, side, group, n = (found.column(c).to_numpy() for c in ("item", "side", "class", "n"))
    out[side, item, group] = n
    return out[0], out[1]


@dataclass
class ClassModel:
    """What scoring needs: frequent words, the class of each item, and logarithms of probabilities."""

    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    """By class before and class."""
    totals: np.ndarray
    """What a smoothed count is divided by, for each class."""
    train_tokens: int
    distinct: int
    vocabulary: DataFrame
    """Count and class of each training word that isn't exchanged before the others: ``word``, ``n``, ``class``."""


def fit_class_model(documents: DataFrame, classes: int = 64, rounds: int = 4, text_column: str = "text") -> ClassModel:
    """Learn classes and counts from all given texts; null texts count as empty ones."""
    spark = documents.sparkSession
    share_package(spark)
    texts = documents.select(F.col(text_column).alias("text"))
    found = texts.mapInArrow(_count_words, "word long, ending long, n long")
    vocabulary = saved(found.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = vocabulary.where((F.col("n") >= total / KNOWN) | (F.col("word") == END)).select("word", "n").toArrow().sort_by("word")
    words, counts = (frequent.column(c).to_numpy() for c in ("word", "n"))
    alone = (counts >= total / ALONE) & (words != END)
    own = np.where(alone, np.cumsum(alone) + ENDINGS, -1)
    own[words == END] = 0
    lexicon, items = Lexicon(words, counts, own), 1 + ENDINGS + int(alone.sum())

    shared = spark.sparkContext.broadcast(lexicon)
    counted = texts.mapInArrow(_count_pairs(lambda: shared.value, items), "a long, b long, n long")
    pairs = saved(counted.groupBy("a", "b").agg(F.sum("n").alias("n")))
    with_itself = np.zeros(items)
    for r in pairs.where("a = b").select("a", "n").collect():  # at most one for each item
        with_itself[r.a] = r.n
    # the end of a text has class 0 to itself; the others begin in turn
    current = np.concatenate([[0], 1 + np.arange(items - 1) % (classes - 1)])
    best, best_table, best_value = current, np.zeros((classes, classes)), -np.inf
    for last in [False] * rounds + [True]:
        after, before = _neighbours(pairs, current, classes)
        table = np.zeros((classes, classes))
        np.add.at(table, current, after)
        if likelihood(table) <= best_value:
            break
        best, best_table, best_value = current, table, likelihood(table)
        if not last:
            current = exchange(after, before, with_itself, current)

    start = spark.sparkContext.broadcast(best_table)
    contexts = texts.mapInArrow(_contexts(lambda: shared.value, best, classes), "word long, class int, contexts array<int>")
    in_order = contexts.repartition(partitions(spark), "word").sortWithinPartitions("word")
    rest = saved(in_order.mapInArrow(_move_words(lambda: start.value), "word long, n long, class int"))

    # from here on every frequent word is an item
    own_classes = best[np.maximum(own, 0)]
    moved = rest.where(F.col("n") >= total / KNOWN).select("word", "class").toArrow()
    own_classes[np.searchsorted(words, moved.column("word").to_numpy())] = moved.column("class").to_numpy()
    lexicon = Lexicon(words, counts, np.where(words == END, 0, np.arange(len(words)) + 1 + ENDINGS))
    best = np.concatenate([best[: 1 + ENDINGS], own_classes])
    frequent_words = spark.sparkContext.broadcast((lexicon, best))
    counted = texts.mapInArrow(
        _count_class_pairs(lambda: frequent_words.value[0], lambda: frequent_words.value[1], classes), "a long, b long, before int, after int, n long"
    )
    table = _class_table(counted, rest, classes)

    tokens_in, words_in = np.zeros(classes), np.zeros(classes)
    np.add.at(tokens_in, own_classes[own >= 0], counts[own >= 0])
    np.add.at(words_in, own_classes[own >= 0], 1)
    for r in rest.groupBy("class").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():  # one row for each class
        tokens_in[r["class"]] += r.n
        words_in[r["class"]] += r.words
    transitions = np.log10((table + SMOOTHING) / (table.sum(1, keepdims=True) + SMOOTHING * classes))
    totals = np.log10(tokens_in + SMOOTHING * (words_in + 1))
    return ClassModel(lexicon, best, transitions, totals, int(total), int(distinct), rest)


def _score_known(model: Callable[[], tuple]):
    """Each text's tokens, those with frequent words, and what the model says of these where they follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lexicon, classes, transitions, totals = model()
            hashes, groups, bounds = tokens(part.column("text"))
            item, count = lexicon.look_up(hashes, groups)
            group, known = classes[item], count > 0
            follows = known & np.append(True, known[:-1])
            chain = np.where(follows, transitions[np.concatenate([[0], group[:-1]]), group], 0.0) - np.where(known, totals[group], 0.0)
            counted = np.where(known, np.log10(count + SMOOTHING), 0.0)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), counted, chain)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("key"), pa.array(np.diff(bounds)), *map(pa.array, sums)],
                ["id", "key", "n_tokens", "n_known", "counted", "chain"],
            )

    return run


def _rare_words(model: Callable[[], tuple]):
    """Every occurrence of a rare word: its place in the text, the class of those that end alike, and its neighbours' classes, -1 for rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lexicon, classes = model()
            hashes, groups, bounds = tokens(part.column("text"))
            item, count = lexicon.look_up(hashes, groups)
            group = np.where(count > 0, classes[item], -1)
            rare = np.flatnonzero(count == 0)
            text = np.searchsorted(bounds, rare, "right") - 1
            # ends surround all texts, and are rare themselves where nothing was learnt
            numbers = rare - bounds[text], classes[item[rare]], np.append(0, group)[rare], np.append(group, 0)[rare + 1]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("key").take(rows), pa.array(hashes[rare]), *(pa.array(x.astype(np.int32)) for x in numbers)],
                ["id", "key", "word", "at", "alike", "before", "after"],
            )

    return run


def _add_rare_words(numbers: Callable[[], tuple]):
    """Each text's sums with those of its rare words, which may be listed once for every copy of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transitions, totals = numbers()
            lists = batch.column("rare")
            text = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
            at, group, before, after, n = (x.to_numpy() for x in lists.flatten().flatten())
            order = np.lexsort((at, text))
            new = np.append(True, (np.diff(text[order]) != 0) | (np.diff(at[order]) != 0))[: len(order)]
            text, group, before, after, n = (x[order[new]] for x in (text, group, before, after, n))
            before = np.where(before < 0, np.append(0, group)[: len(group)], before)
            chain = transitions[before, group] - totals[group] + np.where(after < 0, 0.0, transitions[group, after])
            sums = [np.bincount(text, x, len(batch)) for x in (n > 0, np.log10(n + SMOOTHING), chain)]
            known, counted, links = (pa.array(batch.column(c).to_numpy() + x) for c, x in zip(("n_known", "counted", "chain"), sums))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "copies", "n_tokens")), known.cast(pa.int64()), counted, links], ["id", "copies", "n_tokens", "n_known", "counted", "chain"]
            )

    return run


def score_texts(documents: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the class model, and under single word counts.

    Returns one row for each document: its id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (from word counts alone) and
    ``score``. Unknown words count a tenth of a word. Null and empty texts are an end alone. Repeated
    rows and rows without an id are scored like any others; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    share_package(spark)
    text = F.col(text_column)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.hash(text).alias("key"), text.alias("text"))
    lexicon = spark.sparkContext.broadcast((model.lexicon, model.classes))
    numbers = spark.sparkContext.broadcast((model.transitions, model.totals))
    known = rows.mapInArrow(
        _score_known(lambda: (*lexicon.value, *numbers.value)), "id long, key int, n_tokens long, n_known long, counted double, chain double"
    )
    rare = rows.mapInArrow(_rare_words(lambda: lexicon.value), "id long, key int, word long, at int, alike int, before int, after int")
    looked_up = rare.join(model.vocabulary, "word", "left").select(
        "id", "key", F.struct("at", F.coalesce("class", "alike").alias("class"), "before", "after", F.coalesce("n", F.lit(0)).alias("n")).alias("rare")
    )
    # rows that repeat a document meet in one group: they have equal values, and the words of all of them
    together = known.unionByName(looked_up, allowMissingColumns=True).repartition(partitions(spark), "id", "key")
    both = together.groupBy("id", "key").agg(
        F.count("n_tokens").alias("copies"), *(F.max(c).alias(c) for c in ("n_tokens", "n_known", "counted", "chain")), F.collect_list("rare").alias("rare")
    )
    scored = both.mapInArrow(_add_rare_words(lambda: numbers.value), "id long, copies long, n_tokens long, n_known long, counted double, chain double")
    total = float(np.log10(model.train_tokens + SMOOTHING * (model.distinct + 1)))
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * total).alias("base_score"), (F.col("counted") + F.col("chain")).alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
