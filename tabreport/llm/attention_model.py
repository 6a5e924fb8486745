"""Language-model scores of documents by causal self-attention over subword ids.

The next subword is predicted as a mixture. One part is what followed the last subword in the whole
training corpus; the other points at earlier subwords of the same document. Self-attention
over the ``CONTEXT`` to ``CONTEXT + STRIDE`` subwords before it weighs these places, and a fixed
extra place stands for the corpus counts. Texts are scored in overlapping windows, each subword once.
Training texts are encoded once; all that is learned from them reads the stored subwords.

A word's probability is the mean of what the subwords give and of its share in the training
corpus, which every task gets for its own words only (see ``exchange``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm import exchange
from tabreport.llm.encoding import text_encoder
from tabreport.llm.rows import slices, text_bytes, unpacked, with_results
from tabreport.llm.staging import staged
from tabreport.llm.words import LOWER, NOT_SPACE, word_hashes, word_spans

CLASSES = 2048
WIDTH = 16
CONTEXT, STRIDE = 32, 32
SEEN = CONTEXT + STRIDE
# Attention weights are fitted in so many rounds; each training text takes part in one of them.
ROUNDS = 12
RATE = 0.1
CORPUS_SHARE = 0.7  # of a word's probability that comes from its count in the corpus
END_HASH = np.uint64(1)


class Tokens(NamedTuple):
    """Texts as words and subwords; each text ends in an end token that is a word of its own."""

    hashes: np.ndarray  # of each word
    words: np.ndarray  # words before each text
    ids: np.ndarray  # subwords
    pieces: np.ndarray  # subwords before each word


def tokens_of(texts: pa.Array, tokenizer: str, end_id: int) -> Tokens:
    """Lower-case (A-Z) words of all texts with their subword ids; each distinct word is encoded once."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
    hashes = word_hashes(data, starts, ends)
    encoder = text_encoder(tokenizer)
    first, sizes = encoder.words(data, starts, ends, hashes)
    last = len(encoder.ids)  # the end token
    size, start = np.insert(sizes, counts[1:], 1), np.insert(first, counts[1:], last)
    pieces = np.concatenate(([0], np.cumsum(size)))
    places = np.repeat(start - pieces[:-1], size) + np.arange(pieces[-1])
    ids = np.where(places < last, encoder.ids[np.minimum(places, max(last - 1, 0))] if last else 0, end_id).astype(np.int64)
    return Tokens(np.insert(hashes, counts[1:], END_HASH), counts + np.arange(len(counts)), ids, pieces)


class Counts(NamedTuple):
    """What the whole training corpus says about subwords."""

    classes: np.ndarray  # class of each id; frequent ids have one of their own
    follows: np.ndarray  # (class before, class): probability
    within: np.ndarray  # probability of each id in its class
    stops: np.ndarray  # share of each id's places that end a word


class Attention(NamedTuple):
    query: np.ndarray  # (classes, width), by the last subword
    before: np.ndarray  # keys: by the subword before a place
    at: np.ndarray  # and by the subword at it
    distance: np.ndarray  # score by places back
    corpus: np.ndarray  # score of the corpus counts


class Places(NamedTuple):
    """Subwords of many texts with ``CONTEXT`` empty places before them, filled up to whole windows."""

    size: int  # without the empty places in front
    ids: np.ndarray
    classes: np.ndarray
    before: np.ndarray  # class of the subword before each; texts begin after an end
    corpus: np.ndarray  # probability of each by the corpus counts
    texts: np.ndarray  # where each text begins


def places_of(counts: Counts, ids: np.ndarray, texts: np.ndarray, end_id: int) -> Places:
    classes = counts.classes[ids]
    before = np.concatenate(([0], classes[:-1]))
    before[texts[texts < len(ids)]] = counts.classes[end_id]
    corpus = counts.follows[before, classes] * counts.within[ids]
    filled = lambda x: np.pad(x, (CONTEXT, -len(ids) % STRIDE))
    return Places(len(ids) + -len(ids) % STRIDE, *map(filled, (ids.astype(np.min_scalar_type(len(counts.classes))), classes, before, corpus)), texts)


BACK = np.arange(STRIDE)[:, None] - np.arange(-CONTEXT, STRIDE)[None, :]  # places back of each pair


class Attended(NamedTuple):
    """What the subwords of some windows see: (windows, STRIDE, SEEN), or one row for each subword."""

    weights: np.ndarray  # of seen places; later places and other texts have none
    corpus: np.ndarray  # weight of the corpus counts
    total: np.ndarray
    query: np.ndarray
    keys: np.ndarray  # one row for each place, the context of the first window included
    same: np.ndarray  # flat places in ``weights`` that hold the subword asked for
    chance: np.ndarray  # probability of each subword


def attended(model: Attention, places: Places, first: int, windows: int) -> Attended:
    """Attention of the subwords from ``first`` on to the places before them."""
    own, near = slice(CONTEXT + first, CONTEXT + first + windows * STRIDE), slice(first, CONTEXT + first + windows * STRIDE)
    query = model.query.take(places.before[own], axis=0)
    keys = model.before.take(places.before[near], axis=0)
    keys += model.at.take(places.classes[near], axis=0)
    seen = sliding_window_view(np.ascontiguousarray(keys.T), SEEN, axis=1)[:, ::STRIDE].transpose(1, 0, 2)
    weights = query.reshape(windows, STRIDE, WIDTH) @ seen
    weights += np.where(BACK > 0, model.distance[np.maximum(BACK, 0)], np.float32(-np.inf))
    np.exp(weights, out=weights)
    # Only windows that reach over the start of a text have places to hide.
    begin, texts = first + np.arange(windows) * STRIDE, places.texts
    cut = np.flatnonzero(texts[np.searchsorted(texts, begin + STRIDE - 1, "right") - 1] > begin - CONTEXT)
    start = texts[np.searchsorted(texts, begin[cut, None] + np.arange(STRIDE), "right") - 1]
    weights[cut] *= (begin[cut, None] + np.arange(-CONTEXT, STRIDE))[:, None, :] >= start[:, :, None]
    corpus = np.exp(model.corpus.take(places.before[own]))
    total = weights.reshape(-1, SEEN) @ np.ones(SEEN, np.float32) + corpus
    equal = sliding_window_view(places.ids[near], SEEN)[::STRIDE, None, :] == places.ids[own].reshape(windows, STRIDE, 1)
    equal &= BACK > 0
    # Few are equal: look for them among eight places at a time.
    eights = np.flatnonzero(equal.reshape(-1).view(np.uint64))
    found = np.flatnonzero(equal.reshape(-1, 8).take(eights, axis=0))
    same = eights[found >> 3] * 8 + (found & 7)
    pointed = np.bincount(same // SEEN, weights.reshape(-1).take(same), windows * STRIDE)
    return Attended(weights, corpus, total, query, keys, same, (pointed + corpus * places.corpus[own]) / total)


def chances(model: Attention, counts: Counts, ids: np.ndarray, texts: np.ndarray, end_id: int, block: int = 128) -> np.ndarray:
    """Probability of each subword given those before it in its text."""
    places = places_of(counts, ids, texts, end_id)
    out = np.empty(places.size)
    for first in range(0, places.size, block * STRIDE):
        windows = min(block, (places.size - first) // STRIDE)
        out[first : first + windows * STRIDE] = attended(model, places, first, windows).chance
    return out[: len(ids)]


def first_attention() -> Attention:
    random = np.random.default_rng(7)
    return Attention(*[random.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32) for _ in range(3)], np.zeros(CONTEXT + STRIDE, np.float32), np.full(CLASSES, 3, np.float32))


def likelihood_slopes(model: Attention, counts: Counts, ids: np.ndarray, texts: np.ndarray, end_id: int, block: int = 256) -> list[np.ndarray]:
    """Slopes of the log likelihood of all subwords ``ids`` by the weights of ``model``."""
    slopes = [np.zeros(x.shape) for x in model]
    places = places_of(counts, ids, texts, end_id)

    def add(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
        for column, value in zip(to.T, np.ascontiguousarray(values.T), strict=True):
            column += np.bincount(rows, value, CLASSES)

    for first in range(0, places.size, block * STRIDE):
        windows = min(block, (places.size - first) // STRIDE)
        own, near = slice(CONTEXT + first, CONTEXT + first + windows * STRIDE), slice(first, CONTEXT + first + windows * STRIDE)
        x = attended(model, places, first, windows)
        real = np.arange(first, first + windows * STRIDE) < len(ids)
        chance, share = np.where(real, x.chance, 1), np.where(real, -1 / x.total, 0)
        # The slope by the score of a pair is ``weights * share``, once equal subwords are set against their chance.
        x.weights.reshape(-1)[x.same] *= (1 - 1 / chance[x.same // SEEN]).astype(np.float32)
        scale = share.astype(np.float32)[:, None]
        by_query = (x.weights @ sliding_window_view(x.keys, SEEN, axis=0)[::STRIDE].transpose(0, 2, 1)).reshape(-1, WIDTH) * scale
        by_window = x.weights.transpose(0, 2, 1) @ (x.query * scale).reshape(windows, STRIDE, WIDTH)
        # A place is seen by its own window and by the next one.
        by_key = np.zeros((windows + 1, STRIDE, WIDTH), np.float32)
        by_key[:-1] += by_window[:, :CONTEXT]
        by_key[1:] += by_window[:, CONTEXT:]
        by_key = by_key.reshape(-1, WIDTH)
        add(slopes[0], places.before[own], by_query)
        add(slopes[1], places.before[near], by_key)
        add(slopes[2], places.classes[near], by_key)
        slopes[3] += np.bincount(np.maximum(BACK, 0).ravel(), np.einsum("wij,wi->ij", x.weights, scale.reshape(windows, STRIDE)).ravel(), SEEN)
        slopes[4] += np.bincount(places.before[own], x.corpus * (1 - places.corpus[own] / chance) * share, CLASSES)
    return slopes


class Adam:
    """Moves the weights of ``model`` in place along slopes scaled by their own size."""

    def __init__(self, model: Attention, rate: float) -> None:
        self.model, self.rate, self.n = model, rate, 0
        self.means, self.squares = [np.zeros(x.shape) for x in model], [np.zeros(x.shape) for x in model]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.n += 1
        for value, mean, square, x in zip(self.model, self.means, self.squares, slopes, strict=True):
            mean += 0.1 * (x - mean)
            square += 0.01 * (x * x - square)
            value += (self.rate * (mean / (1 - 0.9**self.n)) / (np.sqrt(square / (1 - 0.99**self.n)) + 1e-8)).astype(np.float32)


def vocabulary_size(tokenizer: str, end_id: int) -> int:
    return max(text_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)


def _encoded(tokenizer: str, end_id: int, kind: np.dtype):
    """For each text its round, its subwords and a byte for each that tells whether it ends a word."""

    def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            tokens = tokens_of(rows.field("text"), tokenizer, end_id)
            texts = tokens.pieces[tokens.words]
            row = pa.StructArray.from_arrays([lists(tokens.ids.astype(kind), texts), lists(word_ends(tokens), texts)], ["ids", "ends"])
            yield pa.RecordBatch.from_arrays([rows.field("round"), row], names=["round", "row"])

    return run


def word_ends(tokens: Tokens) -> np.ndarray:
    """Which subwords are the last of a word."""
    last = np.zeros(len(tokens.ids), bool)
    last[tokens.pieces[1:][np.diff(tokens.pieces) > 0] - 1] = True
    return last


def encode_training(training: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Subwords of all training texts, which are dealt to rounds by their hash."""
    kind = np.min_scalar_type(vocabulary_size(tokenizer, end_id))
    dealt = training.select(F.struct("row.text", F.pmod(F.xxhash64("row.text"), F.lit(ROUNDS)).cast("int").alias("round")).alias("row"))
    return dealt.mapInArrow(_encoded(tokenizer, end_id, kind), "round int, row struct<ids: binary, ends: binary>")


def _subwords(batches: Iterator[pa.RecordBatch], vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.StructArray]]:
    """Subwords of many texts at a time, where each text begins, and the rows."""
    kind = np.min_scalar_type(vocabulary)
    for rows in slices(batches, "ids"):
        data, bounds = text_bytes(rows.field("ids"))
        yield data.view(kind), bounds[:-1] // kind.itemsize, rows


def _slopes(model: Attention, counts: Broadcast[Counts], end_id: int):
    """Sums over a task's texts: slopes of all weights in a row, then the number of subwords."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(x.size for x in model) + 1)
        for ids, texts, _ in _subwords(batches, len(counts.value.classes)):
            slopes = likelihood_slopes(model, counts.value, ids, texts, end_id)
            sums += np.concatenate([*map(np.ravel, slopes), [len(ids)]])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "slope"])

    return run


def fit_attention(subwords: DataFrame, counts: Broadcast[Counts], end_id: int, rate: float = RATE) -> Attention:
    """Fit the attention weights to all training texts by Adam on their likelihood.

    The slopes of a round are summed over all tasks.
    """
    model = first_attention()
    steps = Adam(model, rate)
    for n in range(ROUNDS):
        some = subwords.where(F.col("round") == n).select(F.struct("row.ids").alias("row"))
        summed = some.mapInArrow(_slopes(model, counts, end_id), "cell long, slope double").groupBy("cell").agg(F.sum("slope").alias("slope")).toArrow()
        sums = np.zeros(sum(x.size for x in model) + 1)
        sums[summed["cell"].to_numpy()] = summed["slope"].to_numpy()
        if sums[-1]:
            parts = np.split(sums[:-1] / sums[-1], np.cumsum([x.size for x in model])[:-1])
            steps.step([x.reshape(y.shape) for x, y in zip(parts, model, strict=True)])
    return model


def _subword_counts(classes: np.ndarray, end_id: int):
    """Sums over a task's texts: pairs of classes, then ids, then ids that end a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, singles, last = np.zeros(CLASSES * CLASSES, np.int64), np.zeros(len(classes), np.int64), np.zeros(len(classes), np.int64)
        for ids, _, rows in _subwords(batches, len(classes)):
            found = classes[ids]
            pairs += np.bincount(np.concatenate((classes[[end_id]], found[:-1])) * CLASSES + found, minlength=len(pairs))
            singles += np.bincount(ids, minlength=len(classes))
            last += np.bincount(ids[text_bytes(rows.field("ends"))[0].view(bool)], minlength=len(classes))
        sums = np.concatenate((pairs, singles, last))
        cells = np.flatnonzero(sums)
        for first in range(0, len(cells), 100_000):
            some = cells[first : first + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], names=["cell", "n"])

    return run


def learn_counts(subwords: DataFrame, classes: np.ndarray, end_id: int) -> Counts:
    """Counts over all training texts; their number is bounded by the vocabulary and the classes."""
    summed = subwords.select("row").mapInArrow(_subword_counts(classes, end_id), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(CLASSES * CLASSES + 2 * len(classes))
    sums[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    pairs, (singles, last) = sums[: CLASSES * CLASSES].reshape(CLASSES, CLASSES), sums[CLASSES * CLASSES :].reshape(2, -1)
    smooth = singles + 0.1
    by_class = np.bincount(classes, smooth, CLASSES)
    follows = (pairs + 5 * by_class / by_class.sum()) / (pairs.sum(axis=1, keepdims=True) + 5)
    return Counts(classes, follows.astype(np.float32), smooth / by_class[classes], (last + 0.5) / (singles + 1))


def _id_counts(vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vocabulary, np.int64)
        for ids, _, _ in _subwords(batches, vocabulary):
            sums += np.bincount(ids, minlength=vocabulary)
        ids = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums[ids])], names=["id", "n"])

    return run


def frequent_subwords(subwords: DataFrame, vocabulary: int, end_id: int) -> np.ndarray:
    """Class of each id: the most frequent ids of all training texts have one of their own, others 0."""
    counted = subwords.select(F.struct("row.ids").alias("row")).mapInArrow(_id_counts(vocabulary), "id long, n long")
    summed = counted.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    number = np.zeros(vocabulary, np.int64)
    number[summed["id"].to_numpy()] = summed["n"].to_numpy()
    number[end_id] += 1
    frequent = np.argsort(-number, kind="stable")[: CLASSES - 1]
    classes = np.zeros(vocabulary, np.int64)
    classes[frequent] = np.arange(1, len(frequent) + 1)
    return classes


def frequent_classes(training: DataFrame, tokenizer: str, end_id: int) -> np.ndarray:
    """``frequent_subwords`` of texts that are not encoded yet."""
    return frequent_subwords(encode_training(training, tokenizer, end_id), vocabulary_size(tokenizer, end_id), end_id)


def _word_counts(table: pa.Table) -> pa.Table:
    """For each chunk the count of each of its words over all chunks; and the sums of this part."""
    hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    values, which = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.bincount(which, np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint32), len(values)).astype(np.int64)
    found = np.split(sums[which], np.cumsum([len(x) for x in hashes])[:-1])
    n = len(table)
    return pa.table({"part": table["part"], "chunk": table["chunk"], "counts": pa.array([x.tobytes() for x in found], pa.binary()), "total": pa.array([int(sums.sum())] * n, pa.int64()), "distinct": pa.array([int((sums > 0).sum())] * n, pa.int64())})


def score_documents(docs: DataFrame, held_out: str, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """Score all documents with a model that learns from those whose boolean column ``held_out`` isn't true.

    Texts are lower-cased (A-Z) and split at ASCII white space; an end counts as one more token. Adds
    ``n_tokens``, ``n_known`` (tokens found in training), ``train_tokens``, ``base_score`` (log10
    probability of the tokens by their smoothed training counts alone) and ``score`` (that of the
    model). Null counts as empty: the end alone. Without training documents all tokens are unknown.
    ``docs`` is read more than once; input columns named like a result are replaced.
    """
    training = docs.where(~F.coalesce(F.col(held_out), F.lit(False))).select(F.struct(F.col(text).cast("string").alias("text")).alias("row"))
    # Kept on the disks of the executors until the model is fitted.
    subwords = encode_training(training, tokenizer, end_id).sortWithinPartitions("round").persist(StorageLevel.DISK_ONLY)
    try:
        classes = frequent_subwords(subwords, vocabulary_size(tokenizer, end_id), end_id)
        # Sent once for all rounds and for scoring.
        shared = docs.sparkSession.sparkContext.broadcast(learn_counts(subwords, classes, end_id))
        model = fit_attention(subwords, shared, end_id)
    finally:
        subwords.unpersist(blocking=True)

    chunks, parts = exchange.chunked(docs, text)

    def send_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks()
        data, bounds = text_bytes(rows.field(text))
        data = LOWER[data]
        begin, end, before = word_spans(data, bounds, NOT_SPACE)
        learnt = ~rows.field(held_out).fill_null(False).to_numpy(zero_copy_only=False)
        hashes = np.append(word_hashes(data, begin, end), END_HASH)
        ordered = exchange.distinct(hashes)[0]
        used = np.sort(hashes[:-1][np.repeat(learnt, np.diff(before))])
        sums = (np.searchsorted(used, ordered, "right") - np.searchsorted(used, ordered, "left")).astype(np.uint32)
        sums[ordered == END_HASH] = learnt.sum()
        return exchange.sent(key[0].as_py(), ordered, sums, parts, short=False)

    answers = chunks.groupBy("chunk").applyInArrow(send_words, exchange.SENT).groupBy("part").applyInArrow(_word_counts, "part int, chunk long, counts binary, total long, distinct long")
    answers = staged(answers, "word-counts")
    total, distinct = answers.groupBy("part").agg(F.first("total").alias("total"), F.first("distinct").alias("distinct")).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts = shared.value
        rows = table["row"].combine_chunks()
        tokens = tokens_of(rows.field(text), tokenizer, end_id)
        values = exchange.distinct(np.append(tokens.hashes, END_HASH))[0]
        lists = [x for _, x in sorted(zip(answers["part"].to_pylist(), answers["counts"].to_pylist(), strict=True))]
        known = np.frombuffer(b"".join(lists), np.int64)[np.searchsorted(values, tokens.hashes)]
        share = (known + 0.5) / (total + 0.5 * (distinct + 1))
        texts = tokens.pieces[tokens.words]
        size = np.diff(tokens.pieces)
        pieces = np.log10(chances(model, counts, tokens.ids, texts[:-1], end_id))
        pieces += np.log10(np.where(word_ends(tokens), counts.stops[tokens.ids], 1 - counts.stops[tokens.ids]))
        by_word = np.diff(np.concatenate(([0], np.cumsum(pieces)))[tokens.pieces])
        modelled = np.where(size > 0, 10.0 ** np.maximum(by_word, -300), 0)
        summed = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[tokens.words])
        word = np.log10(CORPUS_SHARE * share + (1 - CORPUS_SHARE) * modelled)
        return pa.table({"row": rows, "n_tokens": np.diff(tokens.words), "n_known": summed(known > 0), "train_tokens": np.full(len(rows), total), "base_score": np.add.reduceat(np.log10(share), tokens.words[:-1]), "score": np.add.reduceat(word, tokens.words[:-1])})

    schema = with_results(chunks, "n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return unpacked(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema), ["n_tokens", "n_known", "train_tokens", "base_score", "score"])
