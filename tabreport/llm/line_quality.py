"""Quality rules: mark each line as content or boilerplate, and keep documents that are mostly content.

Lines are labelled by a linear-chain conditional random field: each line's shape (punctuation,
capitals, digits, symbols, word lengths, repetition) gives a score for either label, neighbouring
lines prefer the same label, and Viterbi decoding picks the best sequence. The field is
fitted to documents that people have judged good or bad; all lines of a judged document count
as content or as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.benchmark_overlap import member
from tabreport.llm.rows import packed, slices, text_bytes, unpacked
from tabreport.llm.words import NOT_SPACE, covered, mixed, whole_windows, window_hashes, word_hashes, word_spans

REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words inside repeated windows
CONTENT_SHARE = 0.5
# The field is fitted to all lines of at most so many judged documents; longer ones are cut into
# chains of so many lines, each with its share of the document's weight.
TRAINING_DOCUMENTS = 2000
CHAIN_LINES = 60

NOT_LINE_END = np.ones(256, bool)
NOT_LINE_END[0x0A] = False


def _bytes_in(text: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


SYMBOLS = _bytes_in(b"#*$%&|<>")
CAPITALS = _bytes_in(bytes(range(0x41, 0x5B)))
DIGITS = _bytes_in(b"0123456789")
STOPS = _bytes_in(b".,;:'\"?")
OTHER_MARKS = _bytes_in(b"!()+-/=@[\\]^_`{}~") | SYMBOLS
CHARACTERS = (np.arange(256) & 0xC0) != 0x80  # the first byte of each code point


class Field(NamedTuple):
    """Scores of a linear-chain field with the labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # (features, 2)
    steps: np.ndarray  # (label before, label)


KEEP_ALL = Field(np.zeros((10, 2)) + np.array([0.0, 1.0]), np.zeros((2, 2)))


class Lines(NamedTuple):
    """Counts per text, and features and words of each line that has a word."""

    counts: np.ndarray
    features: np.ndarray
    words: np.ndarray
    first: np.ndarray  # lines before each text
    numbers: np.ndarray  # place of the line in its text, from 0


def repeated_words(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that occurs twice or more in its text."""
    inside = np.flatnonzero(whole_windows(counts, width))
    text = np.searchsorted(counts, inside, "right").astype(np.uint64)
    hashes = mixed(window_hashes(words, width)[inside] + mixed(text)) if len(inside) else np.empty(0, np.uint64)
    ordered = np.sort(hashes)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return covered(inside[member(hashes, again)], width, len(words)) if len(again) else np.zeros(len(words), bool)


def described(texts: pa.Array) -> Lines:
    """Base counts of each text (words, code points in words, symbols, repeated lines, repeated words) and its lines."""
    data, bounds = text_bytes(texts)
    starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
    n, total = len(bounds) - 1, lambda x: np.concatenate(([0], np.cumsum(x)))
    characters = total(CHARACTERS[data] & NOT_SPACE[data])
    hashes = word_hashes(data, starts, ends)
    repeated = total(repeated_words(hashes, counts, REPEAT_WORDS))
    doubled = total(np.concatenate((hashes[:1] != hashes[:1], hashes[1:] == hashes[:-1])))
    symbols = total(SYMBOLS[data])

    begin, end, _ = word_spans(data, bounds, NOT_LINE_END)
    first_word, last_word = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = last_word > first_word
    begin, end, first_word, last_word = begin[full], end[full], first_word[full], last_word[full]
    text = np.searchsorted(bounds, begin, "right") - 1
    seen = np.unique(mixed(word_hashes(data, begin, end) + mixed(text.astype(np.uint64))), return_index=True)[1]
    again = np.ones(len(begin), bool)
    again[seen] = False

    size, words = np.maximum(characters[end] - characters[begin], 1), last_word - first_word
    share = lambda table: (lambda x: x[end] - x[begin])(total(table[data])) / size
    marks, capitals = share(OTHER_MARKS), share(CAPITALS)
    features = np.stack([np.ones(len(begin)), marks, marks > 0.08, capitals, capitals > 0.5, share(DIGITS), share(STOPS), (repeated[last_word] - repeated[first_word]) / words, (doubled[last_word] - doubled[first_word]) / words, np.minimum(size / words, 20) / 10], axis=1)
    line_ends = total(~NOT_LINE_END[data])
    base = np.stack([np.diff(counts), np.diff(characters[bounds]), np.diff(symbols[bounds]), np.bincount(text[again], minlength=n), np.diff(repeated[counts])], axis=1)
    return Lines(base, features, words, np.searchsorted(text, np.arange(n + 1)), line_ends[begin] - line_ends[bounds[text]])


def best_labels(field: Field, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Viterbi decoding of all texts at once; ``scores``: (lines, 2), ``first``: lines before each text."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    came, labels = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
    best = np.zeros((len(order), 2))
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with a line at each place
    for t, n in enumerate(active):
        ways = best[:n, :, None] + (field.steps if t else 0)
        came[start[:n] + t] = ways.argmax(axis=1)
        best[:n] = (ways.max(axis=1) if t else 0) + scores[start[:n] + t]
    now = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def fit_field(documents: list[np.ndarray], good: np.ndarray, weights: np.ndarray | None = None, rounds: int = 150, rate: float = 0.1, decay: float = 2e-3) -> Field:
    """Fit the field to documents (features of their lines) whose lines are all content or all boilerplate.

    Adam on the conditional likelihood, by forward and backward sums over all documents at once.
    Both kinds weigh the same however many there are, and within a kind the documents do unless
    ``weights`` says otherwise. With one kind only, everything is kept.
    """
    if not (good.any() and (~good).any()):
        return KEEP_ALL
    longest, width = max(map(len, documents)), documents[0].shape[1]
    x = np.zeros((len(documents), longest, width))
    real = np.zeros((len(documents), longest, 1))
    for i, lines in enumerate(documents):
        x[i, : len(lines)], real[i, : len(lines)] = lines, 1
    truth = np.zeros((len(documents), 1, 2))
    truth[np.arange(len(documents)), 0, good.astype(int)] = 1
    weights = np.ones(len(documents)) if weights is None else weights
    share = (weights * np.where(good, 0.5 / weights[good].sum(), 0.5 / weights[~good].sum()))[:, None, None]
    both = real[:, 1:] * real[:, :-1]
    parameters = np.zeros((width + 2, 2))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for n in range(1, rounds + 1):
        scores, steps = x @ parameters[:width], parameters[width:]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t] > 0, scores[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = scores[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1] > 0, np.logaddexp(later[:, :1] + steps[:, 0], later[:, 1:] + steps[:, 1]), 0)
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        labels = np.exp(ahead + behind - whole) * real
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - whole[..., None]) * both[..., None]
        true_pairs = truth[:, :, :, None] * truth[:, :, None, :] * both[..., None]
        each = share / real.sum(axis=1, keepdims=True)
        slope = np.concatenate([np.einsum("dtf,dtl->fl", x, (truth * real - labels) * each), ((true_pairs - pairs) * each[..., None]).sum(axis=(0, 1))]) - decay * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        parameters += rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return Field(parameters[:width], parameters[width:])


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(iter([batch]), "text"):
            lines = described(rows.field("text"))
            chains = [(good, lines.features[i : min(i + CHAIN_LINES, b)].tobytes(), 1 / -(-(b - a) // CHAIN_LINES))
                      for good, a, b in zip(rows.field("good").to_pylist(), lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True)
                      for i in range(a, b, CHAIN_LINES)]
            good, features, weights = zip(*chains, strict=True) if chains else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.bool_()), pa.array(features, pa.binary()), pa.array(weights, pa.float64())], names=["good", "lines", "weight"])


def learn_line_field(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", good: str = "quality", sample: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field to at most ``sample`` judged documents of the table, picked by a hash of their key.

    Rows of ``labels`` without key or judgement are passed over. Without documents of both
    kinds the field calls every line content.
    """
    judged = labels.select(F.col(key).alias("key"), (F.col(good) > 0).alias("good")).where("key is not null and good is not null")
    judged = judged.join(docs.select(F.col(key).alias("key")), "key", "leftsemi").orderBy(F.xxhash64("key"), "key", "good").limit(sample)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(judged), "key").limit(2 * sample)
    found = texts.select(F.struct("good", "text").alias("row")).mapInArrow(_line_features, "good boolean, lines binary, weight double").toPandas()
    width = KEEP_ALL.weights.shape[0]
    return fit_field([np.frombuffer(x).reshape(-1, width) for x in found["lines"]], found["good"].to_numpy(bool), found["weight"].to_numpy())


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(field: Field, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            lines = described(rows.field(text))
            content = best_labels(field, lines.features @ field.weights, lines.first) == 1
            words = np.concatenate(([0], np.cumsum(lines.words * content)))
            dropped = [lines.numbers[a:b][~content[a:b]] for a, b in zip(lines.first[:-1], lines.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows, *lines.counts.astype(np.int64).T, np.diff(words[lines.first]), pa.array(dropped, pa.list_(pa.int64()))], names=["row", *COUNTS, "content_words", "boilerplate_lines"])

    return run


def judge_documents(docs: DataFrame, field: Field, text: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """Label the lines of every document and decide whether to keep it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in
    8-word windows found twice or more), ``content_words``, ``boilerplate_lines`` (line numbers
    from 0), ``base_failed`` (under 20 words, or over 30 % of them in repeated windows) and
    ``kept``: not failed, and at least ``content_share`` of the words in content lines.

    Null and empty texts have no words and fail. Lines without a word have no label. Repeated
    documents are judged alike, and input columns named like a result are replaced.
    """
    schema = docs.select(packed(docs), *[F.lit(0).cast("long").alias(c) for c in [*COUNTS, "content_words"]], F.array(F.lit(0).cast("long")).alias("boilerplate_lines")).schema
    found = docs.select(packed(docs)).mapInArrow(_judge(field, text), schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_words") >= content_share * F.col("n_words")))
    return unpacked(found, [*COUNTS, "content_words", "boilerplate_lines", "base_failed", "kept"])
