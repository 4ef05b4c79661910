"""Hidden Markov language model over whole documents.

Latent states emit symbols: the most frequent words, one symbol for each class of
other words (by word ending), and the end of the text. A word of a class is then
drawn by its corpus count. Baum-Welch counts are summed over all partitions, and
the scaled forward recursion gives a text's exact likelihood.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks, ship_package, written
from tracemetrics.llm.textbytes import SPACED, slices, text_buffer, words

STATES = 8
ITERATIONS = 4
#: Frequent words with a symbol of their own; the model's size is bounded by them and the classes.
OWN_SYMBOLS = 8192
CLASSES = 256
#: Text bytes per chunk, whose distinct words are looked up in the corpus counts together.
CHUNK_BYTES = 8 << 20
#: Longer texts are worked on in stretches of so many tokens side by side. The states at their
#: borders are solved first, so results are those of the whole text.
STRETCH = 1024
#: Symbols whose state probabilities are held in memory at once.
HELD_SYMBOLS = 1 << 19
#: Documents that seed the states' first guess; all else is learned from every training document.
SEED_DOCUMENTS = 200
#: Steps per doubling by which word counts are compared when frequent words are chosen.
COUNT_STEPS = 16
FOLDS, HELD_OUT_FOLD = 7, 2

_CHUNKS = "chunk long, doc_ids array<long>, held_out array<boolean>, first array<long>, codes binary, words binary, kinds binary, counts binary"
_TEXTS = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, rest_score double, symbols binary"


def is_held_out(doc_id: int | None) -> bool:
    """The fold that training never sees."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT_FOLD


def _planes(codes: np.ndarray) -> np.ndarray:
    """32-bit codes as all their lowest bytes, then all second ones and so on: the upper ones compress to little."""
    return np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T)


def _from_planes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<i4").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as codes into their chunk's own dictionary of word hashes, with each word's training count."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        ids = batch.column(0).to_pylist()
        for low, high in slices(offsets, CHUNK_BYTES):
            hashes, kinds, counts = [], [], []
            for a, b in slices(offsets[low:high + 1]):
                found = words(data, offsets[low + a:low + b + 1], SPACED)
                tail = [found.data[np.maximum(found.ends - k, found.starts)].astype(np.int64) | 0x20 for k in (1, 2, 3)]
                hashes.append(found.hashes)
                kinds.append(((tail[0] * 31 + tail[1]) * 31 + tail[2]) % CLASSES)
                counts.append(np.diff(found.first))
            sizes = np.concatenate(counts)
            distinct, place, codes, often = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")  # common words get small codes, which take little room
            distinct, place, codes = distinct[order], place[order], np.argsort(order)[codes]
            held = np.array([is_held_out(i) for i in ids[low:high]])
            seen = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(distinct))
            blobs = (_planes(codes), distinct, np.concatenate(kinds)[place].astype(np.uint8), seen.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([ids[low:high]], pa.list_(pa.int64())), pa.array([held.tolist()], pa.list_(pa.bool_())),
                pa.array([np.concatenate(([0], np.cumsum(sizes)))], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in blobs),
            ], [column.split()[0] for column in _CHUNKS.split(", ")])
            number += 1


def _entries(skipped: np.ndarray):
    """Dictionary entries of chunks, a row each, without the ``skipped`` words (sorted hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *blobs in zip(*batch.columns):
                word, kind, count = (np.frombuffer(x.as_buffer(), t) for x, t in zip(blobs, (np.uint64, np.uint8, np.int32)))
                codes = np.flatnonzero(_places(skipped, word) < 0)
                for at in range(0, len(codes), 100_000):
                    part = codes[at:at + 100_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(part), chunk.as_py())), pa.array(part.astype(np.int32)), pa.array(word[part].view(np.int64)),
                        pa.array(kind[part].astype(np.int32)), pa.array(count[part])], ["chunk", "code", "word", "kind", "own"])
    return run


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    near = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[near] == words, near, -1)


@dataclass
class Lexicon:
    """Bounded corpus facts: totals, the frequent words, and size and types of each class of other words."""

    tokens: int
    types: int
    texts: int
    frequent: np.ndarray  # sorted hashes
    totals: np.ndarray  # their counts
    class_tokens: np.ndarray
    class_types: np.ndarray

    @property
    def end_symbol(self) -> int:
        return len(self.frequent) + CLASSES

    @property
    def symbols(self) -> int:
        return self.end_symbol + 1


    @property
    def shares(self) -> np.ndarray:
        """Add-one share of every symbol in the corpus."""
        counts = np.concatenate((self.totals, self.class_tokens, [self.texts])) + 1
        return counts / counts.sum()


def _lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """``counts``: word, kind and total of every word in training texts.

    Words are frequent from the count on that at most OWN_SYMBOLS of them reach,
    found from a histogram, so that only those words come to the driver.
    """
    kinds = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("total").alias("tokens"), F.count("*").alias("types")).collect()}
    tokens, types = (np.array([kinds[k][name] if k in kinds else 0 for k in range(CLASSES)], np.int64) for name in ("tokens", "types"))
    corpus_tokens, corpus_types = int(tokens.sum()) + texts, int(types.sum()) + (texts > 0)
    step = F.floor(F.log2("total") * COUNT_STEPS)
    least, reached = None, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        reached += row["count"]
        if reached > OWN_SYMBOLS:
            break
        least = row.step
    frequent = [] if least is None else counts.where(step >= least).select("word", "kind", "total").collect()
    for row in frequent:
        tokens[row.kind] -= row.total
        types[row.kind] -= 1
    hashes = np.array([r.word for r in frequent], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(corpus_tokens, corpus_types, texts, hashes[order], np.array([r.total for r in frequent], np.int64)[order], tokens, types)


def _texts(lexicon: Lexicon):
    """Join a chunk with the corpus counts of its rarer words: symbols and count-based scores of its documents."""
    def run(chunk: pa.Table, entries: pa.Table) -> pa.Table:
        row = {name: chunk.column(name)[0] for name in chunk.column_names}
        codes, distinct, kinds = (np.frombuffer(row[n].as_buffer(), t) for n, t in (("codes", np.uint8), ("words", np.uint64), ("kinds", np.uint8)))
        codes = _from_planes(codes)
        total = np.zeros(len(distinct), np.int64)
        total[entries.column("code").to_numpy()] = entries.column("total").to_numpy()
        near = _places(lexicon.frequent, distinct)
        own = near >= 0
        total[own] = lexicon.totals[near[own]]
        base = np.log10((total + 1) / (lexicon.tokens + lexicon.types + 1))
        rest = np.log10((total + 1) / (lexicon.class_tokens + lexicon.class_types + 1)[kinds])
        symbol = len(lexicon.frequent) + kinds.astype(np.int64)
        symbol[own], rest[own] = near[own], 0.0
        first = row["first"].values.to_numpy()
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[codes])))[first]) for x in ((total > 0).astype(np.int64), base, rest)]
        end = np.log10((lexicon.texts + 1) / (lexicon.tokens + lexicon.types + 1))
        line = np.insert(symbol[codes].astype(np.uint16), first[1:], lexicon.end_symbol)
        ends = 2 * (first + np.arange(len(first)))
        return pa.table([row["doc_ids"].values, row["held_out"].values, pa.array(np.diff(first) + 1), pa.array(sums[0] + (lexicon.texts > 0)),
                         pa.array(sums[1] + end), pa.array(sums[2]),
                         pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(line)])],
                        names=[column.split()[0] for column in _TEXTS.split(", ")])
    return run


@dataclass
class Model:
    """First-state, transition and emission (symbol by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _steps(line: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Sequences by falling length, and for each step the symbols of those that are still running."""
    lengths = np.diff(borders)
    order = np.argsort(-lengths, kind="stable")
    starts, running = borders[:-1][order], len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return order, (line[starts[:n] + t] for t, n in enumerate(running))


@dataclass
class Stretches:
    """Pieces of sequences that can be worked on one by one: what comes before and after each is known."""

    borders: np.ndarray
    text: np.ndarray  # the sequence of each
    first: np.ndarray  # does it begin its sequence
    before: np.ndarray  # state probabilities of the token before it, given all up to there; 0 for the first
    after: np.ndarray  # by state of its last token, how likely the rest of the sequence is, up to a factor

    def held(self) -> Iterator["Stretches"]:
        """Groups of about HELD_SYMBOLS symbols."""
        for a, b in slices(self.borders, HELD_SYMBOLS):
            yield Stretches(self.borders[a:b + 1], *(x[a:b] for x in (self.text, self.first, self.before, self.after)))


def _transfers(model: Model, line: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each stretch, by state of its first and its last token, how likely its symbols are, up to a factor."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    out = np.empty((len(starts), *model.move.shape))
    state = np.eye(len(model.start)) * model.emit[line[starts[order]]][:, None, :]
    for t in range(1, lengths.max(initial=0)):
        n = np.count_nonzero(lengths > t)
        out[order[n:len(state)]] = state[n:]
        state = (state[:n] @ model.move) * model.emit[line[starts[order[:n]] + t]][:, None, :]
        state /= state.sum(axis=(1, 2), keepdims=True)
    out[order[:len(state)]] = state
    return out


def stretches(model: Model, line: np.ndarray, borders: np.ndarray) -> Stretches:
    """Cut sequences after every STRETCH symbols and solve the states at the cuts exactly."""
    lengths = np.diff(borders)
    pieces = np.maximum(1, -(-lengths // STRETCH))
    text = np.repeat(np.arange(len(lengths)), pieces)
    within = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = np.append(borders[text] + within * STRETCH, borders[-1])
    before, after = np.zeros((len(text), len(model.start))), np.ones((len(text), len(model.start)))
    cut = np.flatnonzero(pieces[text] > 1)
    most = HELD_SYMBOLS // STRETCH
    transfer = [_transfers(model, line, cuts[cut[low:low + most]], cuts[cut[low:low + most] + 1]) for low in range(0, len(cut), most)]
    transfer = dict(zip(cut.tolist(), np.concatenate(transfer) if transfer else ()))
    for k in cut[within[cut] > 0].tolist():
        state = (model.start if within[k - 1] == 0 else before[k - 1] @ model.move) @ transfer[k - 1]
        before[k] = state / state.sum()
    for k in cut[within[cut] > 0][::-1].tolist():
        state = model.move @ (transfer[k] @ after[k])
        after[k - 1] = state / state.sum()
    return Stretches(cuts, text, within == 0, before, after)


def log_likelihood(model: Model, line: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence, by the scaled forward recursion."""
    out = np.zeros(len(borders) - 1)
    parts = stretches(model, line, borders)
    order, steps = _steps(line, parts.borders)
    total, state = np.zeros(len(order)), None
    for symbols in steps:
        state = (_begin(model, parts, order) if state is None else state[:len(symbols)] @ model.move) * model.emit[symbols]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:len(symbols)] += np.log(scale)
    np.add.at(out, parts.text[order], total)
    return out


def _begin(model: Model, parts: Stretches, order: np.ndarray) -> np.ndarray:
    """State probabilities of each stretch's first token before it is seen."""
    return np.where(parts.first[order, None], model.start, parts.before[order] @ model.move)


def expected_counts(model: Model, line: np.ndarray, borders: np.ndarray) -> Model:
    """Baum-Welch expectations: how often states begin, follow each other and emit each symbol."""
    total = Model(np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit))
    for parts in stretches(model, line, borders).held():
        part = _stretch_counts(model, line, parts)
        total = Model(total.start + part.start, total.move + part.move, total.emit + part.emit)
    return total


def _stretch_counts(model: Model, line: np.ndarray, parts: Stretches) -> Model:
    order, steps = _steps(line, parts.borders)
    forward, scales, seen = [], [], []
    for symbols in steps:
        state = (forward[-1][:len(symbols)] @ model.move if forward else _begin(model, parts, order)) * model.emit[symbols]
        scale = state.sum(axis=1, keepdims=True)
        forward.append(state / scale)
        scales.append(scale)
        seen.append(symbols)
    move, back = np.zeros_like(model.move), np.zeros((0, len(model.start)))
    for t in range(len(forward) - 1, -1, -1):
        ending = parts.after[order[len(back):len(forward[t])]]
        ending = ending / (forward[t][len(back):] * ending).sum(axis=1, keepdims=True)
        move += forward[t][:len(back)].T @ back
        ahead = np.concatenate((back @ model.move.T, ending))
        back = ahead * model.emit[seen[t]] / scales[t]
        forward[t] *= ahead
    if not forward:
        return Model(np.zeros_like(model.start), move, np.zeros_like(model.emit))
    move += parts.before[order[:len(back)]].T @ back
    symbols, weights = np.concatenate(seen), np.concatenate(forward)
    emit = np.stack([np.bincount(symbols, weights[:, k], len(model.emit)) for k in range(weights.shape[1])], axis=1)
    return Model(forward[0][parts.first[order[:len(back)]]].sum(axis=0), move * model.move, emit)


def _lines(column: pa.Array, most: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``most`` symbols with their symbols and borders."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 2
    every = np.frombuffer(column.buffers()[2], np.uint16)
    for a, b in slices(offsets, most):
        yield a, b, every[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def _expect(model, states: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Model = model.value
        start, move, emit = np.zeros_like(now.start), np.zeros_like(now.move), np.zeros_like(now.emit)
        for batch in batches:
            for _, _, line, borders in _lines(batch.column(0), HELD_SYMBOLS):
                part = expected_counts(now, line, borders)
                start, move, emit = start + part.start, move + part.move, emit + part.emit
        counts = np.vstack((start[None], move, emit))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), *(pa.array(counts[:, k].copy()) for k in range(states))],
                                         ["row", *(f"s{k}" for k in range(states))])
    return run


def _normal(counts: np.ndarray, states: int, prior: np.ndarray) -> Model:
    """Counts (start, moves, emissions, a row each) plus a little of the corpus distribution, as probabilities."""
    start, move, emit = counts[0] + 1, counts[1:1 + states] + 1, counts[1 + states:] + 10 * prior[:, None]
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _bags(symbols: int):
    """How often each text holds each symbol."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, line in zip(*batch.columns):
                bag = np.bincount(np.frombuffer(line.as_buffer(), np.uint16), minlength=symbols)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()]), pa.array([bag.tobytes()], pa.binary())], ["key", "bag"])
    return run


def _first_guess(texts: DataFrame, lexicon: Lexicon, states: int) -> Model:
    """States that each lean towards one of a few seed documents, chosen far apart.

    The seeds are drawn by a hash, at twice the needed rate, so that no task
    sends more than its part of them to the driver.
    """
    symbols, prior = lexicon.symbols, lexicon.shares
    rate = min(1.0, 2 * SEED_DOCUMENTS / max(1, lexicon.texts))
    drawn = (texts.select(F.xxhash64("doc_id", "symbols").alias("key"), "symbols").where(F.pmod("key", F.lit(1 << 40)) < int(rate * (1 << 40)))
             .dropDuplicates(["key"]))
    sample = in_tasks(drawn, _bags(symbols), "key long, bag binary").orderBy("key").limit(SEED_DOCUMENTS).collect()
    bags = np.array([np.frombuffer(r.bag, np.int64) for r in sample] or [np.zeros(symbols)], float)
    roots = np.sqrt(bags / np.maximum(bags.sum(axis=1, keepdims=True), 1))
    usable = np.minimum(1, bags.sum(axis=1) / 100)
    chosen = [int(np.argmax(bags.sum(axis=1)))]
    while len(chosen) < states:
        chosen.append(int(np.argmax(usable * (1 - (roots @ roots[chosen].T).max(axis=1)))))
    emit = np.stack([0.5 * prior + 0.5 * (bags[k] + prior) / (bags[k].sum() + 1) for k in chosen], axis=1)
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _score(model, train_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, line, borders in _lines(batch.column(6), 1 << 21):
                part = batch.slice(a, b - a)
                score = log_likelihood(model.value, line, borders) / np.log(10) + part.column(5).to_numpy()
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(np.full(b - a, train_tokens)), part.column(4), pa.array(score)],
                                                 ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def scored_texts(docs: DataFrame, states: int = STATES, iterations: int = ITERATIONS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the documents outside the held-out fold.

    Tokens are runs without ASCII white space, A-Z in lower case, and one end per
    text; null texts are empty. Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one unigram) and
    score. Repeated rows count as often as they come; documents without an id
    are trained on; with no training documents all scores come from the prior.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks = written(in_tasks(docs, _chunks, _CHUNKS), "chunks")
    dictionaries, fields = chunks.select("chunk", "words", "kinds", "counts"), "chunk long, code int, word long, kind int, own int"
    counts = written(in_tasks(dictionaries, _entries(np.zeros(0, np.uint64)), fields).where("own > 0")
                     .groupBy("word").agg(F.min("kind").alias("kind"), F.sum("own").alias("total")), "word-counts")
    trained = chunks.select(F.size(F.filter("held_out", lambda x: ~x)).alias("n")).agg(F.sum("n")).first()[0] or 0
    lexicon = _lexicon(counts, trained)
    # Frequent words stand in every chunk; their counts travel with the lexicon and only rarer ones are joined.
    entries = in_tasks(dictionaries, _entries(lexicon.frequent), fields).select("chunk", "code", "word").join(counts.select("word", "total"), "word")
    texts = written(chunks.drop("counts").groupBy("chunk").cogroup(entries.select("chunk", "code", "total").groupBy("chunk"))
                    .applyInArrow(_texts(lexicon), _TEXTS), "texts")
    training = texts.where("not held_out").select("doc_id", "symbols")
    model = _first_guess(training, lexicon, states)
    for _ in range(iterations):
        parts = in_tasks(training.select("symbols"), _expect(spark.sparkContext.broadcast(model), states),
                         ", ".join(["row int", *(f"s{k} double" for k in range(states))]))
        rows = parts.groupBy("row").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states))).orderBy("row").collect()
        counts = np.array([tuple(r)[1:] for r in rows]) if rows else np.zeros((1 + states + lexicon.symbols, states))
        model = _normal(counts, states, lexicon.shares)
    return in_tasks(texts, _score(spark.sparkContext.broadcast(model), lexicon.tokens),
                    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
