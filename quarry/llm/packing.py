"""Packing documents into training sequences of a fixed number of tokens.

Documents become pieces of at most ``capacity`` tokens. How many pieces have
each length is all that packing depends on, so the histogram (at most
``capacity`` rows) is packed first and pieces are then dealt to the places
made for their length.

The histogram is packed by the configuration linear program: a configuration
is a set of lengths that fits one sequence, and every length must be covered
as often as it occurs. Multiplicative weights price the lengths, raising
those still uncovered; dynamic programming over the capacity finds the most
valuable configuration at these prices. The fractional answer is rounded
down, and best fit, longest first, packs what rounding left over.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import TEXTS_AT_ONCE, encode_texts, vocabulary_file
from quarry.llm.numbering import numbered
from quarry.sources.tables import stored

CAPACITY = 2048

WORD_VOCABULARY = "word_bpe_49k.json"

#: Closes every document.
END_OF_DOCUMENT = (0).to_bytes(4, "little")

#: Prices set by multiplicative weights; more rounds follow the linear program more closely.
PRICING_ROUNDS = 200

#: Above 1, a long length starts dearer than short ones that fill the same room, so short ones stay for filling gaps.
LONG_FIRST = 1.1

#: Configurations in use: sorted lengths, and how many sequences are filled so.
Configurations = Counter[tuple[int, ...]]

#: Control characters that Python takes for white space and the vocabulary doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"

SPACE = re.compile(r"[ \n]+")


def chunks(text: str) -> list[str]:
    """The text cut at white space, which this vocabulary drops, as it drops letter case."""
    if any(mark in text for mark in SEPARATORS):
        return SPACE.split(text)
    return (text.lower() if text.isascii() else text).split()


def token_pieces(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 folder: str | None = None, vocabulary: str = WORD_VOCABULARY, with_ids: bool = False) -> DataFrame:
    """``(key, piece, start, length, ids_crc32)``: the token ids of each document, cut every ``capacity`` tokens.

    A document is its text's ids and an end mark; a null or empty text is the
    end mark alone. Only documents over ``capacity`` tokens are cut.
    ``with_ids`` adds ``ids``, binary, little-endian unsigned 32-bit.
    """
    definition = vocabulary_file(vocabulary, folder)
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                ids = [x + END_OF_DOCUMENT for x in encode_texts(rows.column(1).to_pylist(), chunks, definition)]
                pieces = [(row, at // step, at // 4, x[at:at + step])
                          for row, x in enumerate(ids) for at in range(0, len(x), step)]
                owner, number, first, parts = zip(*pieces)
                columns = {"key": rows.column(0).take(pa.array(owner)), "piece": pa.array(number, pa.int32()),
                           "start": pa.array(first, pa.int64()), "length": pa.array([len(x) // 4 for x in parts], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(parts, pa.binary())} if with_ids else {}))

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return documents.select(F.col(key), F.col(text)).mapInArrow(cut, schema).withColumnRenamed("key", key)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter[int]:
    """The lengths, with repeats, of the greatest total price that fit in ``capacity``."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fitting = np.searchsorted(lengths, room, side="right")
        if fitting:
            values = best[room - lengths[:fitting]] + prices[:fitting]
            choice = int(values.argmax())
            if values[choice] > best[room]:
                best[room], last[room] = values[choice], choice
    chosen: Counter[int] = Counter()
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            chosen[int(last[room])] += 1
            room -= int(lengths[last[room]])
    return chosen


def fractional_packing(counts: dict[int, int], capacity: int, rounds: int = PRICING_ROUNDS) -> list[tuple[Counter[int], float]]:
    """Configurations and how often to use each, near an optimum of the linear program.

    A length is first worth about as much as the room it takes. Each round
    gives an equal share of the sequences to the most valuable configuration
    and makes the lengths it covers cheaper.
    """
    lengths = np.array(sorted(counts))
    needed = np.array([counts[x] for x in lengths.tolist()], dtype=float)
    share = max(1.0, float(lengths @ needed) / capacity) / rounds
    weights = (lengths / capacity) ** LONG_FIRST
    covered = np.zeros(len(lengths))
    used = []
    for _ in range(rounds):
        open_lengths = covered < needed
        if not open_lengths.any():
            break
        index = np.flatnonzero(open_lengths)
        chosen = best_configuration(lengths[index], weights[index], capacity)
        at = index[list(chosen)]
        copies = np.array(list(chosen.values()), dtype=float)
        amount = min(share, float(((needed[at] - covered[at]) / copies).min()))
        covered[at] += amount * copies
        weights[at] *= np.exp(-0.5 * amount * copies / needed[at])
        used.append((Counter({int(lengths[i]): int(n) for i, n in zip(at, copies)}), amount))
    return used


def best_fit(counts: dict[int, int], capacity: int) -> Configurations:
    """Best-fit decreasing over a histogram: sequences filled alike are handled together."""
    by_room: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    rooms: list[int] = []

    def put(filled: tuple[int, ...], room: int, times: int) -> None:
        if not by_room[room]:
            bisect.insort(rooms, room)
        by_room[room][filled] += times

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, capacity // length)
                put((length,) * each, capacity - each * length, left // each)
                left %= each
                continue
            room = rooms[at]
            filled, there = by_room[room].popitem()
            each = min(left, room // length)
            times = min(there, left // each)
            if there > times:
                by_room[room][filled] = there - times
            if not by_room[room]:
                rooms.pop(at)
            put(filled + (length,) * each, room - each * length, times)
            left -= each * times
    packed: Configurations = Counter()
    for configurations in by_room.values():
        packed.update(configurations)
    return packed


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> Configurations:
    """Sequences of at most ``capacity`` that hold every length as often as ``counts`` says, as few as can be found.

    Rounding keeps whole uses of configurations that fill a sequence to the
    last token. Those lose nothing against the optimum; the rest, with the
    short lengths among it, is left to best fit.
    """
    left = Counter(counts)
    packed: Configurations = Counter()
    for chosen, amount in fractional_packing(counts, capacity):
        full = sum(chosen.elements()) == capacity
        times = min([int(amount), *(left[length] // copies for length, copies in chosen.items())])
        if full and times:
            packed[tuple(sorted(chosen.elements(), reverse=True))] += times
            left.subtract({length: copies * times for length, copies in chosen.items()})
    packed.update(best_fit({length: n for length, n in left.items() if n}, capacity))
    return packed


def places(packed: Configurations) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within the length.

    A row says: from number ``first`` on, ``copies`` pieces at a time share a
    sequence, beginning with ``sequence`` at ``offset``.
    """
    rows, taken, sequence = [], Counter(), 0
    for filled, times in packed.items():
        offset = 0
        for length, copies in Counter(filled).items():
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in sequences of ``capacity``.

    Offsets within a sequence run from 0 without gaps. ``order`` must
    identify a piece. Lengths must lie between 1 and ``capacity``. The
    places are at most a few thousand rows for any number of pieces.
    """
    counts = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    table = places(pack_histogram(counts, capacity)).to_dict("list")
    lengths, first, copies, sequence, offset = (np.array(table[x], dtype=np.int64)
                                                for x in ("length", "first", "copies", "sequence", "offset"))
    of_length = {x: slice(*np.searchsorted(lengths, [x, x + 1])) for x in set(lengths.tolist())}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers, sizes = batch["_number"].to_numpy(), batch[length].to_numpy()
            at = np.zeros(len(batch), dtype=np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                span = of_length[size]
                at[rows] = span.start + np.searchsorted(first[span], numbers[rows], side="right") - 1
            passed = numbers - first[at]
            yield batch.drop(columns="_number").assign(sequence_id=sequence[at] + passed // copies[at],
                                                       offset=offset[at] + passed % copies[at] * sizes)

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return numbered(pieces, length, order, "_number").mapInPandas(deal, f"{kept}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    pieces = stored(token_pieces(documents, folder=folder), "pieces")
    return pack(pieces, ["doc_id", "piece"])
