"""Find stretches of a text in which a sequence of words repeats over and over.

A stretch of period q holds at least four copies of the sequence, so it contains a block of 2^k words, q <= 2^k < 2q,
whose next occurrence lies exactly q words further on: within a stretch, a block of q words or more occurs only
at every q-th word. Blocks of each dyadic length therefore ask for their next occurrence in the window right
after their start. The suffix array holds all occurrences of a block as one range, and a wavelet matrix over it finds the smallest position
of a range beyond a given one in a logarithmic number of steps. Each answer is a candidate period, which is then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

LEAST_WORDS, LEAST_COPIES = 6, 4
AT_ONCE = 1 << 17  # words of several texts whose suffixes are sorted together; a longer text is sorted by itself
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.binary())])


def suffix_array(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and rows (block start, length, first and last place of its occurrences in that order).

    ``words`` are numbers from 0, ``text`` says which text each belongs to; a suffix ends with its text. Sorting doubles the
    compared length each time and looks only at suffixes that are still equal. Blocks start at every half of
    their length; only those with several occurrences are listed.
    """
    n = len(words)
    key = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[order]
    rank, blocks, size = np.empty(n, np.int64), [], 1
    while True:
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(slots)))
        begin = slots[first]
        places = order[slots]
        rank[places] = np.repeat(begin, count)
        again = np.repeat(count > 1, count)
        slots, places = slots[again], places[again]
        if not len(slots):
            return order, np.concatenate(blocks or [np.empty((0, 4), np.int64)])
        ends = np.repeat(begin + count, count)[again]
        block = places % max(size // 2, 1) == 0
        blocks.append(np.stack([places[block], np.full(block.sum(), size), rank[places[block]], ends[block]], axis=1))
        after = np.minimum(places + size, n - 1)
        inside = (places + size < n) & (text[after] == text[places])
        key = rank[places] * (n + 1) + np.where(inside, rank[after] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[slots], key = places[by], key[by]
        size *= 2


def next_in_range(values: np.ndarray, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each query the smallest of ``values[low:high]`` above ``after``, or -1; ``values`` are 0..n-1 in any order."""
    levels = []
    for bit in reversed(range(max(len(values) - 1, 1).bit_length())):
        one = values >> bit & 1
        zeros = np.append(0, np.cumsum(1 - one))
        levels.append((bit, zeros.astype(np.int32)))
        values = np.concatenate([values[one == 0], values[one == 1]])
    a, b, index = low, high, np.zeros(len(low), np.int64)
    for bit, zeros in levels:  # how many of the range are below after + 1
        za, zb = zeros[a], zeros[b]
        up = (after + 1) >> bit & 1 == 1
        index += np.where(up, zb - za, 0)
        a, b = np.where(up, zeros[-1] + a - za, za), np.where(up, zeros[-1] + b - zb, zb)
    index[after + 1 >= 1 << len(levels)] = len(values)
    found = index < high - low
    a, b, index, result = low[found], high[found], index[found], np.zeros(found.sum(), np.int64)
    for bit, zeros in levels:  # the value with that many below it
        za, zb = zeros[a], zeros[b]
        up = index >= zb - za
        index -= np.where(up, zb - za, 0)
        result += up.astype(np.int64) << bit
        a, b = np.where(up, zeros[-1] + a - za, za), np.where(up, zeros[-1] + b - zb, zb)
    out = np.full(len(low), -1, np.int64)
    out[found] = result
    return out


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    n, step, end = 0, 64, min(len(a), len(b))
    while n < end:
        differ = np.flatnonzero(a[n : min(n + step, end)] != b[n : min(n + step, end)])
        if len(differ):
            return n + int(differ[0])
        n, step = min(n + step, end), 2 * step
    return n


def periodic_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs (start, length, period), by start and period."""
    numbers: dict = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    bounds = np.cumsum([0, *map(len, texts)])
    runs: list[list] = [[] for _ in texts]
    if not len(words):
        return runs
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order, blocks = suffix_array(words, text)
    at, size, low, high = blocks.T
    distance = next_in_range(order, low, high, at) - at
    near = (2 * distance > size) & (distance <= size)
    last: dict[tuple[int, int], int] = {}
    for i, q in sorted(zip(at[near].tolist(), distance[near].tolist())):
        t = int(text[i])
        if i < last.get((t, q), 0):
            continue
        begin, end = int(bounds[t]), int(bounds[t + 1])
        right = i + q + equal_words(words[i:end], words[i + q : end])
        left = i - equal_words(words[begin:i][::-1], words[begin : i + q][::-1])
        last[t, q] = right - q
        if right - left >= max(LEAST_WORDS, LEAST_COPIES * q):
            runs[t].append((left - begin, right - left, q))
    return [sorted(r) for r in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, with only the first copy of what each run repeats."""
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\1" * (length - period)
    return b" ".join([w for w, drop in zip(words, dropped) if not drop])


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, texts, group, size = [], [], [], 0
        for k, raw in enumerate(batch.column("raw"), 1):
            group.append((raw.as_py() or b"").split())
            size += len(group[-1])
            if k == len(batch) or size > AT_ONCE:
                found = periodic_runs(group)
                runs += [[dict(zip(("start", "length", "period"), run)) for run in r] for r in found]
                texts += map(collapsed, group, found)
                group, size = [], 0
        columns = [batch.column("doc_id"), pa.array(runs, RESULT.field("runs").type), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, schema=RESULT)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): its ``runs`` by start and period, and its ``collapsed`` text without the repeats, in UTF-8.

    A run is a stretch of words of smallest period q, at least four times as long as q and at least six words, that cannot be
    extended. Of each run only the first q words stay in the collapsed text, whose words are joined by one space.
    Words are separated by ASCII white space. Null counts as an empty text; repeated rows are described
    each; no documents give no rows; other columns are ignored.
    """
    return docs.select("doc_id", F.col("text").cast("binary").alias("raw")).mapInArrow(described, from_arrow_schema(RESULT))


def stretch_summary(docs: DataFrame) -> DataFrame:
    """``repeated_stretches`` in numbers: how many runs, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run has the most copies, of equal ones the first; its four columns are null without runs.
    """
    copies = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("copies"), (-r.start).alias("first"), (-r.period).alias("short"), r.length.alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    best = F.col("best")
    return repeated_stretches(docs).withColumn("best", F.array_max(copies)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-best.first).alias("start"),
        best.length.alias("length"),
        (-best.short).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
