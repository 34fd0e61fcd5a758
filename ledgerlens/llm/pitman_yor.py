"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

Each word of the corpus has a restaurant for the words that follow it. What these
do not know is served by the text's own restaurant, so words that a text has used
are likelier to return. All texts share one parent, the restaurant of the corpus's
words; it has one customer for each table of the following words, and its
base distribution spells them: byte by byte, in restaurants for the last ``ORDER`` bytes that share those of shorter
contexts as parents, down to a uniform choice. In each restaurant customers sit
by the Chinese-restaurant process, and each table sends one customer to the
parent. Seating is resampled by Gibbs sweeps over whole dishes: given the others,
a dish's customers are seated afresh, in doubling groups. Predictive
probabilities are averaged over the sweeps after burn-in. Random draws follow from
the words, so scores do not depend on how the corpus is split into partitions.

Every training word and every pair of neighbours is counted. The spelling model knows contexts of three
bytes, whose number does not follow the corpus, and is broadcast. Statistics of words and pairs grow with the corpus:
they stay distributed. Documents are read once and stored in packs of numbered words. A pack asks the shards of words and
pairs for each of its own once, and scores its documents from the replies: a text's probability is a product over its
words, as if no pair were known, times a gain for each known pair.

A-Z is lower-cased; tokens are words between ASCII white space, then one end of
text. Null texts count as empty. Rows with the same ID and text are scored once
and each get the result. Without training documents only the spelling model's
uniform base is left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.automata import word_hashes, word_spans
from ledgerlens.llm.tables import materialise, row_key
from ledgerlens.llm.windows import mix

ORDER = 3
SWEEPS, BURN_IN = 8, 3
DISCOUNT, STRENGTH = 0.6, 1.0
# How firmly a text keeps to the corpus: its score averages the probabilities under each of these strengths.
TEXT_STRENGTHS = np.array([10.0, 100.0, 1_000.0, 10_000.0])
SEED = 20_240_601
# Tokens whose words and pairs are looked up together.
PACK_WORDS = 1_000_000
# Tokens that one shard of the words and pairs serves on average.
SHARD_WORDS = 4_000_000
END_OF_TEXT = b"\n"
# Words recur in many pairs: with room for a dictionary of them, stored pairs take half the space.
_STORED = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}
# What packs of documents learn about their words.
_WORD_VALUES = ["n", "score", "asking", "contexts", "followers"]


class Draws:
    """Binomial draws for dishes, each from its own key, whatever other dishes share its batch."""

    def __init__(self, keys: np.ndarray, sweep: int):
        self.keys, self.turn = mix(keys.view(np.uint64)) + np.uint64(SEED + sweep), 0

    def __call__(self, dish: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
        self.turn += 1
        state = mix(self.keys[dish]) + np.uint64(self.turn)
        u = (mix(state ^ np.uint64(1 << 40)) >> np.uint64(11)) * 2.0**-53
        if (n == 1).all():
            return np.where(p > 0.5, u < p, u >= 1 - p).astype(np.int64)
        rarer = np.minimum(p, 1 - p)
        spread = np.sqrt(n * rarer * (1 - rarer))
        drawn = np.zeros(len(dish), dtype=np.int64)
        # Wide distributions are as good as normal; the others are walked up from zero.
        wide = np.flatnonzero(spread >= 6)
        v = (mix(state[wide] ^ np.uint64(1 << 50)) >> np.uint64(11)) * 2.0**-53
        normal = np.sqrt(-2 * np.log(1 - u[wide])) * np.cos(2 * np.pi * v)
        drawn[wide] = np.clip(np.rint(n[wide] * rarer[wide] + spread[wide] * normal), 0, n[wide])
        at = np.flatnonzero(spread < 6)
        left, q, size = u[at], rarer[at], n[at]
        mass = np.exp(size * np.log1p(-q))
        while len(at := at[more := (left >= mass) & (drawn[at] < size)]):
            left, q, size, mass = (left - mass)[more], q[more], size[more], mass[more]
            mass = mass * (size - drawn[at]) / (drawn[at] + 1) * q / (1 - q)
            drawn[at] += 1
        return np.where(p > 0.5, n - drawn, drawn)


def seat(
    draw: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], customers: np.ndarray, base: np.ndarray, strength: float | np.ndarray = STRENGTH, discount: float = DISCOUNT
) -> np.ndarray:
    """Tables that the ``customers`` of each dish open when seated in turn; ``base`` is the dish's parent probability.

    ``draw`` gives binomial numbers for the places of dishes, sizes and probabilities.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    dish = np.flatnonzero(customers > 1)
    guests, base, strength = customers.ravel()[dish], base.ravel()[dish], np.broadcast_to(strength, customers.shape).ravel()[dish]
    seated = opened = np.ones(len(dish), dtype=np.int64)
    while len(dish):
        group = np.minimum(guests - seated, seated)
        new = (strength + discount * opened) * base
        opened = opened + draw(dish, group, new / (seated - discount * opened + new))
        seated = seated + group
        tables.ravel()[dish] = opened
        wait = np.flatnonzero(seated < guests)
        dish, guests, base, strength, seated, opened = (x[wait] for x in (dish, guests, base, strength, seated, opened))
    return tables


def log_rising(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 of ``x (x + 1) ... (x + n - 1)`` for positive ``x`` and ``n``.

    With ``x`` the strength of a restaurant without discount times a dish's parent
    probability, this is the weight of ``n`` customers with that dish, summed over
    all their seatings.
    """
    shape = np.broadcast_shapes(np.shape(x), np.shape(n))
    x, n = (np.broadcast_to(v, shape).ravel().astype(float) for v in (x, n))
    total = np.log10(x)
    for step in range(1, 8):
        more = np.flatnonzero(n > step)
        total[more] += np.log10(x[more] + step)
    more = np.flatnonzero(n > 8)
    low, high = ((y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y**3) for y in (x[more] + 8, x[more] + n[more]))
    total[more] += (high - low) / np.log(10)
    return total.reshape(shape)


class Spelling:
    """Probabilities of the next byte after the last ``ORDER``, averaged over seatings."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        shifts = np.arange(8 * ORDER, -1, -8)
        seen = np.unique((grams[:, None] >> shifts) & 255)
        self.symbols = np.zeros(256, dtype=np.int64)  # 0 stands for all bytes never seen
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        self.size = size = len(seen) + 1
        code = (self.symbols[(grams[:, None] >> shifts) & 255] * size ** np.arange(ORDER, -1, -1)).sum(axis=1)

        # Contexts of each length that occur, and the row of each one's parent among the shorter ones.
        contexts = [np.unique(code // size % size**k) for k in range(ORDER + 1)]
        contexts[0] = np.zeros(1, dtype=np.int64)
        parent = [np.searchsorted(contexts[k - 1], contexts[k] % size ** (k - 1)) for k in range(1, ORDER + 1)]
        customers = [np.zeros((len(c), size), dtype=np.int64) for c in contexts]
        np.add.at(customers[-1], (np.searchsorted(contexts[-1], code // size), code % size), counts)

        # Rows of all lengths are stacked; an unknown context is served in that of its longest known suffix.
        self.rows, first = np.zeros(1, dtype=np.int32), 1
        for k in range(1, ORDER + 1):
            self.rows = np.tile(self.rows, size)
            self.rows[contexts[k]] = np.arange(first, first + len(contexts[k]))
            first += len(contexts[k])

        unseen = max(256 - len(seen), 1)
        uniform = np.full((1, size), 1 / (len(seen) + unseen))
        uniform[0, 0] *= unseen
        rng = np.random.default_rng(SEED)
        served = [np.broadcast_to(uniform, c.shape) for c in customers]
        average = [0.0] * (ORDER + 1)
        for sweep in range(SWEEPS):
            tables = [None] * (ORDER + 1)
            for k in range(ORDER, -1, -1):
                tables[k] = seat(lambda _, n, p: rng.binomial(n, p), customers[k], served[k - 1][parent[k - 1]] if k else uniform)
                if k:
                    customers[k - 1][:] = 0
                    np.add.at(customers[k - 1], parent[k - 1], tables[k])
            for k in range(ORDER + 1):
                opened = STRENGTH + DISCOUNT * tables[k].sum(axis=1, keepdims=True)
                base = served[k - 1][parent[k - 1]] if k else uniform
                total = customers[k].sum(axis=1, keepdims=True) + STRENGTH
                served[k] = (customers[k] - DISCOUNT * tables[k] + opened * base) / total
                if sweep >= BURN_IN:
                    average[k] = average[k] + served[k] / (SWEEPS - BURN_IN)
        self.next = np.concatenate(average)
        self.next[:, 0] /= unseen  # each byte never seen has its part of their common share

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log probability of spelling each word, with its end."""
        data = self.symbols[np.frombuffer(b"".join(b" " * ORDER + w + b" " for w in words), np.uint8)]
        context = sum(data[k : len(data) - ORDER + k] * self.size ** (ORDER - 1 - k) for k in range(ORDER))
        total = np.concatenate([[0.0], np.cumsum(np.log10(self.next[self.rows[context], data[ORDER:]]))])
        lengths = np.array([len(w) + ORDER + 1 for w in words])
        starts = np.cumsum(lengths) - lengths
        return total[starts + lengths - ORDER] - total[starts]


def _pair_hash(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    mixed = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + after
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from dishes with one and with two customers."""
    return min(0.95, once / (once + 2 * twice)) if once and twice else DISCOUNT


def _groups(codes: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``codes`` below ``top``, equal ones by place, and where in it each different one begins."""
    bits = len(codes).bit_length()
    if int(top) << bits < 1 << 63:
        # Sorting numbers that end in their own place is many times faster than sorting places.
        both = np.sort(codes << bits | np.arange(len(codes)))
        order, codes = both & (1 << bits) - 1, both >> bits
    else:
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
    return order, np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])


def _numbers(column: pa.Array | pa.ChunkedArray, kind: str | type = np.int64) -> list[np.ndarray]:
    return [np.frombuffer(c.as_buffer(), kind) for c in column]


def _compress(data: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(data), "zstd", asbytes=True) + data.nbytes.to_bytes(8, "little")


def _decompress(column: pa.Array | pa.ChunkedArray, kind: str | type = np.int64) -> list[np.ndarray]:
    buffers = (c.as_buffer() for c in column)
    return [np.frombuffer(pa.decompress(b[:-8], int.from_bytes(b[-8:], "little"), "zstd"), kind) for b in buffers]


def _squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers in few bytes: all first bytes stand together, then all second ones, and so on."""
    return _compress(numbers.reshape(-1, 1).view(np.uint8).T)


def _expand(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """What ``_squeeze`` made small."""
    return [np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel() for planes in _decompress(column, np.uint8)]


def pack_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Documents in packs of about ``PACK_WORDS`` tokens, so that each word and pair is asked for once a pack.

    A pack has its documents' ``keys``, ``lengths`` and ``training`` flags, its distinct ``words`` by rising
    ``hashes`` with their numbers of ``times`` in training documents, and its ``tokens`` as places among these words.
    """

    def split(text):
        """A text with its end, the hashes of its tokens, and where these begin and end."""
        text = text.encode().lower()
        starts, ends = spans = word_spans(text)
        return text + END_OF_TEXT, np.append(word_hashes(text, spans), np.uint64(0)), np.append(starts, len(text)), np.append(ends, len(text) + 1)

    def pack(number, keys, training, texts, hashes, starts, ends):
        lengths, sizes = (np.array([len(x) for x in column]) for column in (hashes, texts))
        coded = pa.array(np.concatenate(hashes).view(np.int64)).dictionary_encode()
        hashes, tokens = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(hashes)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        tokens = place[tokens]
        times = np.bincount(tokens[np.repeat(training, lengths)], minlength=len(order))
        # One occurrence of each word tells how to write it.
        seen = np.empty(len(order), dtype=np.int64)
        seen[tokens] = np.arange(len(tokens))
        shift, text = np.repeat(np.cumsum(sizes) - sizes, lengths)[seen], b"".join(texts)
        spans = zip(*((np.concatenate(x)[seen] + shift).tolist() for x in (starts, ends)))
        row = [number, len(tokens), np.array(keys).tobytes(), lengths.tobytes(), np.array(training).tobytes(), *map(_squeeze, (tokens, hashes[order], times))]
        row.append(b" ".join(text[start:end] for start, end in spans))
        return pa.record_batch([pa.array([v]) for v in row], names=["pack", "size", "keys", "lengths", "training", "tokens", "hashes", "times", "words"])

    def packs(batches):
        number, size, rows = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for key, text, train in zip(*(batch.column(c) for c in ("key", "text", "training"))):
                rows.append((key.as_py(), train.as_py(), *split(text.as_py() or "")))
                size += len(rows[-1][3])
                if size >= PACK_WORDS:
                    yield pack(number, *zip(*rows))
                    number, size, rows = number + 1, 0, []
        if rows:
            yield pack(number, *zip(*rows))

    rows = docs.select(row_key().alias("key"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(packs, "pack long, size long, keys binary, lengths binary, training binary, tokens binary, hashes binary, times binary, words binary")


def vocabulary(packs: DataFrame) -> DataFrame:
    """Every distinct token of all documents: ``word`` (bytes), its ``hash`` and ``n``, how often training documents have it."""

    def unpack(batches):
        for batch in batches:
            for words, hashes, times in zip(batch.column("words"), _expand(batch.column("hashes")), _expand(batch.column("times"))):
                yield pa.record_batch([pa.array(words.as_py().split(b" "), pa.binary()), pa.array(hashes), pa.array(times)], names=["word", "hash", "n"])

    rows = packs.select("words", "hashes", "times").mapInArrow(unpack, "word binary, hash long, n long")
    return rows.groupBy("word", "hash").agg(F.sum("n").alias("n"))


class Pairs:
    """Distinct pairs of neighbours in a pack, by rising hashes: places of their words ``before`` and ``after``.

    The end of a text also stands before its first word. ``order`` sorts the pack's tokens by pair, and a
    pair's tokens begin there at ``first``.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, hashes: np.ndarray):
        before, ends = np.roll(tokens, 1), np.cumsum(lengths)
        before[ends - lengths] = tokens[ends - 1]
        self.order, self.first = _groups(before * len(hashes) + tokens, len(hashes) ** 2)
        self.before, self.after = (x[self.order[self.first]] for x in (before, tokens))
        self.hash = _pair_hash(*(hashes[x].view(np.uint64) for x in (self.before, self.after)))


def _deal(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``hashes`` by shard, and where in it each shard begins and ends."""
    shard = (hashes % shards).astype(np.min_scalar_type(shards))
    return np.argsort(shard, kind="stable"), np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))


def count_pairs(packs: DataFrame, shards: int) -> DataFrame:
    """How often (``n``) the word ``after`` follows ``before`` in training documents; 0 is the border of a text.

    Further rows, without these words, tell each ``pack`` how often its own pairs of each ``shard`` were ``found``.
    """

    def send(batches):
        for batch in batches:
            columns = _expand(batch.column("tokens")), _numbers(batch.column("lengths")), _numbers(batch.column("training"), bool), _expand(batch.column("hashes"))
            for pack, tokens, lengths, training, hashes in zip(batch.column("pack"), *columns):
                pairs = Pairs(tokens, lengths, hashes)
                n = np.add.reduceat(np.repeat(training, lengths)[pairs.order].astype("<u4"), pairs.first, dtype="<u4")
                order, edges = _deal(pairs.hash, shards)
                columns = hashes[pairs.before[order]], hashes[pairs.after[order]], n[order]
                for s in np.flatnonzero(np.diff(edges)):
                    values = [int(s), pack.as_py(), *(_compress(c[edges[s] : edges[s + 1]]) for c in columns)]
                    yield pa.record_batch([pa.array([v]) for v in values], names=["shard", "pack", "before", "after", "n"])

    def count(rows: pa.Table) -> pa.Table:
        parts = _decompress(rows["before"])
        before, after, n = np.concatenate(parts), np.concatenate(_decompress(rows["after"])), np.concatenate(_decompress(rows["n"], "<u4"))
        order = np.lexsort((after, before))
        before, after = before[order], after[order]
        first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1])))
        total = np.add.reduceat(n[order], first, dtype=np.int64)
        found = np.empty(len(order), dtype=np.int64)
        found[order] = np.repeat(total, np.diff(first, append=len(order)))
        replies = [_squeeze(f) for f in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        known = first[total > 0]
        pairs = pa.table({"before": before[known], "after": after[known], "n": total[total > 0]})
        return pa.concat_tables([pairs, pa.table({"pack": rows["pack"], "shard": rows["shard"], "found": replies})], promote_options="default")

    sent = packs.select("pack", "tokens", "lengths", "training", "hashes").mapInArrow(send, "shard long, pack long, before binary, after binary, n binary")
    return sent.groupBy("shard").applyInArrow(count, "before long, after long, n long, pack long, shard long, found binary")


def pair_tables(pairs: np.ndarray, n: np.ndarray, contexts: np.ndarray, followers: np.ndarray, n_pairs: int, discount: float) -> np.ndarray:
    """Tables of repeated pairs, averaged over sweeps; they follow from the ``pairs``' hashes, wherever these are seated.

    ``contexts`` counts the different words before a pair's second word, ``followers`` those after its first one.
    Seating starts from one table for each pair.
    """
    sweeps, strength = SWEEPS - BURN_IN, STRENGTH + discount * (followers - 1)
    return sum(seat(Draws(pairs, i), n, contexts / max(n_pairs, 1), strength, discount) for i in range(sweeps)) / sweeps


def _by_word(pairs: DataFrame, value: Column, after: str, before: str) -> DataFrame:
    """Sums of ``value`` over the pairs that end in each word (``after``) and that begin with it (``before``), by its ``hash``."""
    none = F.lit(0).cast("double")
    sides = F.array(
        F.struct(F.col("after").alias("hash"), value.alias(after), none.alias(before)),
        F.struct(F.col("before").alias("hash"), none.alias(after), value.alias(before)),
    )
    return pairs.select(F.inline(sides)).groupBy("hash").agg(F.sum(after).alias(after), F.sum(before).alias(before))


def seat_pairs(pairs: DataFrame, neighbours: DataFrame, n_pairs: int, discount: float) -> DataFrame:
    """Tables beyond the first of each pair, summed by its second word (``more_guests``) and by its first (``more_asking``)."""

    @F.arrow_udf("double")
    def more(before: pa.Array, after: pa.Array, *columns: pa.Array) -> pa.Array:
        before, after, *columns = (x.to_numpy(zero_copy_only=False) for x in (before, after, *columns))
        return pa.array(pair_tables(_pair_hash(before.view(np.uint64), after.view(np.uint64)), *columns, n_pairs, discount) - 1)

    met = pairs.where("n > 1").join(neighbours.select(F.col("hash").alias("after"), "contexts"), "after")
    met = met.join(neighbours.select(F.col("hash").alias("before"), "followers"), "before")
    met = met.select("before", "after", more("before", "after", "n", "contexts", "followers").alias("more"))
    return _by_word(met, F.col("more"), "more_guests", "more_asking")


def learn_spelling(words: DataFrame) -> Spelling:
    """Fit the spelling model to all training words, one customer per word restaurant's table."""

    def count(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                data = np.frombuffer(b"".join(b" " * ORDER + w + b" " for w in words), np.uint8).astype(np.int64)
                grams = sum(data[k : len(data) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
                # Runs that end in the next word's padding cross a border.
                ends = np.cumsum([len(w) + ORDER + 1 for w in words])[:-1, None]
                grams = np.delete(grams, (ends - ORDER + np.arange(ORDER)).ravel())
                grams, n = np.unique(grams, return_counts=True)
                yield pa.record_batch([pa.array(grams), pa.array(n.astype(np.int64))], names=["gram", "n"])

    grams = words.where("n > 0").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toPandas()
    return Spelling(grams["gram"].to_numpy(dtype=np.int64), grams["n"].to_numpy(dtype=np.int64))


def _word_scores(words: DataFrame, spelling: Spelling, types: int, customers: int, discount: float) -> DataFrame:
    """Per word: ``hash``, ``score`` (log probability in the word restaurant) and what ``words`` had."""
    shared = words.sparkSession.sparkContext.broadcast(spelling)
    # Tables in the word restaurant are one per training word, but for the rare second one.
    opened = STRENGTH + discount * types

    def score(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("word").to_pylist()
            hashes, guests = (batch.column(c).to_numpy() for c in ("hash", "guests"))
            spelled = 10 ** shared.value.log10(names)
            p = np.zeros(len(names))
            for sweep in range(SWEEPS - BURN_IN):
                tables = seat(Draws(hashes, sweep), guests, spelled, opened, discount)
                p += (guests - discount * tables + opened * spelled) / (customers + STRENGTH) / (SWEEPS - BURN_IN)
            values = {c: batch.column(c).cast("double") for c in _WORD_VALUES if c != "score"} | {"score": pa.array(np.log10(np.maximum(p, 1e-300)))}
            # Half the width keeps seven digits; the rest, all zeros, takes no room on the way to the packs.
            values |= {c: values[c].cast("float", safe=False).cast("double") for c in ("score", "asking")}
            yield pa.record_batch({"hash": batch.column("hash")} | {c: values[c] for c in _WORD_VALUES})

    return words.mapInArrow(score, "hash long, " + ", ".join(f"{c} double" for c in _WORD_VALUES))


def look_up_words(packs: DataFrame, words: DataFrame, shards: int) -> DataFrame:
    """Tell each ``pack`` the values of its own words of each ``shard``, one after another in ``found``."""

    def ask(batches):
        for batch in batches:
            for pack, hashes in zip(batch.column("pack").to_pylist(), _expand(batch.column("hashes"))):
                order, edges = _deal(hashes, shards)
                asked = [(int(s), pack, _squeeze(hashes[order[edges[s] : edges[s + 1]]])) for s in np.flatnonzero(np.diff(edges))]
                yield pa.record_batch(list(map(pa.array, zip(*asked))), names=["shard", "pack", "hashes"])

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("hash")
        known, values = words["hash"].to_numpy(), np.stack([words[c].to_numpy() for c in _WORD_VALUES])
        # A pack's words come in rising order, so searches stay close to each other.
        found = [_squeeze(values[:, np.searchsorted(known, h)]) for h in _expand(asked["hashes"])]
        return pa.table({"pack": asked["pack"], "shard": asked["shard"], "found": pa.array(found, pa.binary())})

    asked = packs.select("pack", "hashes").mapInArrow(ask, "shard long, pack long, hashes binary").groupBy("shard")
    served = words.withColumn("shard", F.pmod("hash", F.lit(shards))).groupBy("shard")
    return asked.cogroup(served).applyInArrow(answer, "pack long, shard long, found binary")


def _score_pack(pack: pa.Table, found: pa.Table, shards: int, size: int, n_pairs: int, discount: float) -> pa.Table:
    """Scores of a pack's documents from what was ``found`` about its words and pairs; ``size`` is what add-one counts divide by."""
    keys, lengths = (_numbers(pack[c])[0] for c in ("keys", "lengths"))
    tokens, hashes = (_expand(pack[c])[0] for c in ("tokens", "hashes"))
    found = found.sort_by("shard")
    about_words, about_pairs = (_expand(found.filter(pc.equal(found["pairs"], side))["found"]) for side in (False, True))
    values = np.empty((len(_WORD_VALUES), len(hashes)))
    values[:, _deal(hashes, shards)[0]] = np.hstack([v.view(np.float64).reshape(len(values), -1) for v in about_words])
    n, score, asking, contexts, followers = values
    base = np.log10((n + 1) / size)

    # A restaurant serves a known pair itself so many times as often as it asks its parent.
    pairs = Pairs(tokens, lengths, hashes)
    times = np.empty(len(pairs.hash), dtype=np.int64)
    times[_deal(pairs.hash, shards)[0]] = np.concatenate(about_pairs)
    own = np.where(times > 0, 1 - discount, 0.0)
    again = np.flatnonzero(times > 1)
    own[again] = times[again] - discount * pair_tables(
        pairs.hash[again], times[again], contexts[pairs.after[again]], followers[pairs.before[again]], n_pairs, discount
    )
    ratio = np.empty(len(tokens))
    ratio[pairs.order] = np.repeat(own / asking[pairs.before], np.diff(pairs.first, append=len(tokens)))

    # How often each token's word was used before in its text.
    doc = np.repeat(np.arange(len(keys)), lengths)
    order, first = _groups(doc * len(hashes) + tokens, len(keys) * len(hashes))
    uses = np.diff(first, append=len(order))
    used = np.empty(len(order), dtype=np.int64)
    used[order] = np.arange(len(order)) - np.repeat(first, uses)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    # A text's words are also its contexts: its end stands for its start. A restaurant asks its parent with probability ``escape``.
    p, escape = 10**score, np.log10(asking / (n + STRENGTH))
    word, holder, known = tokens[order[first]], doc[order[first]], np.flatnonzero(ratio)
    seated = []
    for strength in TEXT_STRENGTHS:
        alone = log_rising(strength * p[word], uses) + uses * escape[word]
        gains = np.log10(1 + ratio[known] * (place[known] + strength) / (used[known] + strength * p[tokens[known]]))
        seated.append(np.bincount(holder, alone, len(keys)) + np.bincount(doc[known], gains, len(keys)) - log_rising(strength, lengths))
    # Average the probabilities of texts over the strengths of their restaurants.
    best = np.max(seated, axis=0)
    total = best + np.log10((10 ** (np.stack(seated) - best)).mean(axis=0))
    seen = np.bincount(doc[n[tokens] > 0], minlength=len(keys))
    return pa.table({"key": keys, "tokens": lengths, "known": seen, "base": np.bincount(doc, base[tokens], len(keys)), "score": total})


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``."""
    store = partial(materialise, free_shuffles=True, **_STORED)
    packs = store(pack_texts(docs, training))
    shards = 1 + (packs.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS
    counted = store(count_pairs(packs, shards))
    pairs = counted.where("before is not null").select("before", "after", "n")
    n_pairs, once, twice = pairs.agg(F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    pair_discount = _discount(once, twice)
    neighbours = store(_by_word(pairs, F.lit(1.0), "contexts", "followers"))
    more = seat_pairs(pairs, neighbours, n_pairs, pair_discount)

    words = vocabulary(packs).join(neighbours, "hash", "left").join(more, "hash", "left").fillna(0)
    words = store(words.select(
        "word", "hash", "n", "contexts", "followers", F.round(F.col("contexts") + F.col("more_guests")).cast("long").alias("guests"),
        (STRENGTH + pair_discount * (F.col("followers") + F.col("more_asking"))).alias("asking"),
    ))
    total, customers, types, once, twice = words.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "guests")),
        *(F.count_if(c) for c in (F.col("n") > 0, F.col("guests") == 1, F.col("guests") == 2)),
    ).first()
    scored = _word_scores(words, learn_spelling(words), types, customers, _discount(once, twice))

    def score(pack: pa.Table, found: pa.Table) -> pa.Table:
        return _score_pack(pack, found, shards, total + types + 1, n_pairs, pair_discount)

    found = look_up_words(packs, scored, shards).withColumn("pairs", F.lit(False))
    found = found.union(counted.where("before is null").select("pack", "shard", "found", F.lit(True)))
    texts = packs.select("pack", "keys", "lengths", "tokens", "hashes").groupBy("pack").cogroup(found.groupBy("pack"))
    sums = texts.applyInArrow(score, "key long, tokens long, known long, base double, score double")
    sums = store(sums.dropDuplicates(["key"]))
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    return rows.join(sums, "key").select(
        "doc", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )
