"""Keep or drop texts by plain rules that run in the order that rejects most for the least time.

Most texts fail no rule or one, so the order decides the cost. Every task times all rules on a sample of its
texts, then runs first what rejects most per second, and stops at the first rule that rejects a text. The
verdict does not depend on the order.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from capsight.llm.tables import corpus_table

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
INNER_BYTES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character
NO_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalpha())
SAMPLE, EVERY = 200, 20_000  # all rules judge the first SAMPLE of every EVERY texts of a task
RESULT = pa.schema(
    [("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
)


class Text:
    """A text's words, lines and counts, each found when first asked for."""

    def __init__(self, raw: bytes):
        self.raw = raw
        self.words = raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        return len(self.raw.translate(None, SPACE + INNER_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a sequence of three words that the text has twice or more."""
        triples = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(triples)
        if len(counts) == len(triples):
            return 0
        starts = [i for i, triple in enumerate(triples) if counts[triple] > 1]
        return 3 + sum(min(3, b - a) for a, b in zip(starts, starts[1:]))

    @cached_property
    def base_failed(self) -> bool:
        return len(self.words) < 50 or 100 * self.n_repeat_words > 50 * len(self.words)


def odd_word_length(text: Text) -> bool:
    return not 2 * len(text.words) <= text.word_chars <= 15 * len(text.words)


def many_symbols(text: Text) -> bool:
    return 10 * text.n_symbols > len(text.words)


def repeated_lines(text: Text) -> bool:
    return 10 * text.n_dup_lines > 3 * len(text.lines)


def few_letters(text: Text) -> bool:
    """Fewer than 70 % of the words hold a letter; every character beyond ASCII counts as one."""
    return 10 * sum(1 for word in text.words if word.translate(None, NO_LETTERS)) < 7 * len(text.words)


def broken_off_lines(text: Text) -> bool:
    return 10 * sum(line.rstrip().endswith((b"...", "…".encode())) for line in text.lines) > 3 * len(text.lines)


def bullet_list(text: Text) -> bool:
    return 10 * sum(line.lstrip().startswith((b"-", b"*", "•".encode())) for line in text.lines) > 9 * len(text.lines)


def one_pair_of_words(text: Text) -> bool:
    """A fifth of the text is the same two words again and again."""
    (a, b), n = Counter(zip(text.words, text.words[1:])).most_common(1)[0]
    return n > 1 and 5 * n * (len(a) + len(b)) > sum(map(len, text.words))


def hardly_any_content(text: Text) -> bool:
    """The text shrinks to a twelfth when compressed."""
    packer = zlib.compressobj(1)
    return 12 * (len(packer.compress(text.raw)) + len(packer.flush())) < len(text.raw)


RULES: tuple[Callable[[Text], bool], ...] = (
    odd_word_length, many_symbols, repeated_lines, few_letters, broken_off_lines, bullet_list, one_pair_of_words, hardly_any_content,
)


def most_rejected_per_second(seconds: dict[Callable, float], rejected_by: Iterable[frozenset]) -> list[Callable]:
    """Rules by how many sampled texts each rejects per second, of those that the rules before it let pass."""
    left, texts, order = dict(seconds), list(rejected_by), []
    while left:
        best = max(left, key=lambda rule: (sum(rule in hits for hits in texts) / left[rule], -left[rule]))
        order.append(best)
        del left[best]
        texts = [hits for hits in texts if best not in hits]
    return order


class Cascade:
    """Judges texts one after another and keeps the rules in their best order."""

    def __init__(self, rules: Iterable[Callable[[Text], bool]] = RULES, sample: int = SAMPLE, every: int = EVERY):
        self.order, self.sample, self.every, self.seen = list(rules), sample, every, 0

    def passes(self, text: Text) -> bool:
        at = self.seen % self.every
        self.seen += 1
        if at >= self.sample:
            return not any(rule(text) for rule in self.order)
        if at == 0:
            self.seconds, self.hits = dict.fromkeys(self.order, 1e-9), []
        hits = set()
        for rule in self.order:
            start = time.perf_counter()
            if rule(text):
                hits.add(rule)
            self.seconds[rule] += time.perf_counter() - start
        self.hits.append(frozenset(hits))
        if at == self.sample - 1:
            self.order = most_rejected_per_second(self.seconds, self.hits)
        return not hits


def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cascade = Cascade()
    for batch in batches:
        rows = []
        for raw in batch.column("raw"):
            text = Text(raw.as_py() or b"")
            counts = (len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words)
            rows.append((*counts, text.base_failed, not text.base_failed and cascade.passes(text)))
        columns = zip(*rows) if rows else [[]] * (len(RESULT) - 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, f.type) for c, f in zip(columns, list(RESULT)[1:])]], schema=RESULT)


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): its counts, ``base_failed`` and ``kept``.

    A text fails the base check with fewer than 50 words or when more than half of its words lie in repeated sequences
    of three; then it is not kept and no rule runs. Every other text is kept unless one of ``RULES`` rejects
    it. Words are separated by ASCII white space. Null counts as an empty text; repeated rows are judged each;
    no documents give no rows; other columns are ignored.
    """
    return docs.select("doc_id", F.col("text").cast("binary").alias("raw")).mapInArrow(judged, from_arrow_schema(RESULT))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return rule_verdicts(corpus_table(spark, folder, "documents"))
