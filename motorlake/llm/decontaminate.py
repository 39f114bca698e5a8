"""Find benchmark items in documents, with a few edits allowed.

An item within k edits of a passage, cut into k + 1 pieces, has at least one piece in it
unchanged. All pieces are searched at once; where one is found, Myers' bit-parallel algorithm
gives the distance of the whole item. Items too short for an edit are found between word boundaries.

Items and texts are compared in lower case, with ASCII punctuation and white space as single
spaces.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.session import materialize

#: Edits allowed in each hundred characters of an item.
EDIT_PERCENT = 6
#: Items of so many characters after normalization do not occur by chance. A shorter one that more than
#: this share of all documents has is a common phrase, and no reason to drop them.
TELLING_CHARS, COMMON_SHARE = 40, 0.001
#: Characters of benchmark text that are searched at once; a larger benchmark takes more scans.
BLOCK_CHARS = 8 << 20

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def normalize(text: str | None) -> str:
    """Lower case, with ASCII punctuation and white space as single spaces."""
    return b" ".join((text or "").lower().encode().translate(_PLAIN).split()).decode()


#: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _is_boundary(text: str, at: int) -> bool:
    """Whether a word can end or begin before the character ``at``."""
    around = text[max(0, at - 1) : at + 1]
    return at in (0, len(text)) or bool(_UNSPACED.search(around)) or not all(unicodedata.category(c)[0] in "LMN" for c in around)


def _symbols(pattern: str) -> dict[str, int]:
    places: dict[str, int] = defaultdict(int)
    for k, c in enumerate(pattern):
        places[c] |= 1 << k
    return places


def least_distance(places: dict[str, int], length: int, text: str) -> int:
    """The least edit distance between a pattern and any part of ``text``.

    ``places`` has a bit for each place of a character in the pattern. One column of the table
    of distances is kept as its steps up and down, in a bit each.
    """
    every, last = (1 << length) - 1, 1 << length - 1
    up, down, score = every, 0, length
    best = length
    for c in text:
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1 & every, fall << 1 & every  # a match may begin anywhere
        up, down = fall | ~(diagonal | rise) & every, rise & diagonal
    return best


class ItemSearch:
    """Search texts for a bounded block of items."""

    def __init__(self, items: list[tuple[int | None, str | None]], edit_percent: int) -> None:
        import ahocorasick

        self._items = []
        pieces = defaultdict(list)
        for item_id, text in items:
            text = normalize(text)
            if not text:
                continue
            edits = len(text) * edit_percent // 100
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((len(self._items), b))
            self._items.append((item_id, text, edits, _symbols(text)))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The least distance of each item that is in the text, by its place in the block."""
        found: dict[int, int] = {}
        if not self._items or not text:
            return found
        text = normalize(text)
        seen = set()
        for end, places in self._pieces.iter(text):
            for k, offset in places:
                _, item, edits, symbols = self._items[k]
                start = end + 1 - offset
                # Pieces of one passage lie near each other; a window that covers both serves them all.
                if found.get(k) == 0 or (k, start) in seen:
                    continue
                seen.add((k, start))
                if edits == 0:
                    if _is_boundary(text, start) and _is_boundary(text, end + 1):
                        found[k] = 0
                    continue
                if text.startswith(item, max(start, 0)):
                    found[k] = 0
                    continue
                distance = least_distance(symbols, len(item), text[max(0, start - edits) : start + len(item) + edits])
                if distance <= edits:
                    found[k] = min(distance, found.get(k, distance))
        return found

    def item(self, k: int) -> tuple[int | None, int]:
        """The id and length of an item."""
        return self._items[k][0], len(self._items[k][1])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """The distinct items in blocks of a bounded size. Each becomes a stated set of queries."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        yield [tuple(x) for x in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _search(docs: DataFrame, benchmark: DataFrame, edit_percent: int, block_chars: int) -> DataFrame:
    """Add (item_id, item_chars, distance) to the columns of ``docs`` but its text, for each item found."""
    at, kept = docs.columns.index("text"), [c for c in docs.columns if c != "text"]
    schema = docs.drop("text").schema.add("item_id", "long").add("item_chars", "integer").add("distance", "integer")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, block_chars):

        def scan(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(items, edit_percent)
            for batch in batches:
                hits = [(row, *search.item(k), n) for row, text in enumerate(batch.column(at)) for k, n in search.find(text.as_py()).items()]
                rows, *columns = zip(*hits) if hits else ((), (), (), ())
                own = batch.select(kept).take(pa.array(rows, pa.int64()))
                new = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))]
                yield pa.record_batch([*own.columns, *new], [*kept, "item_id", "item_chars", "distance"])

        found = found.union(docs.mapInArrow(scan, schema))
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, distance) for each document and each item of ``benchmark`` in it.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other columns are ignored.
    Whole texts are searched, with ``edit_percent`` edits for every hundred characters of an item. An item
    too short for one edit must occur unchanged, as whole words; one common word is in many documents.
    Null and empty texts match nothing. Repeated documents each give rows; repeated items count once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _search(rows, benchmark, edit_percent, block_chars).select("doc_id", "item_id", "distance")


@dataclass
class Decontamination:
    """``docs`` without benchmark leaks, and each found item: (item_id, item_chars, documents, common)."""

    docs: DataFrame
    items: DataFrame


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT, common_share: float = COMMON_SHARE, block_chars: int = BLOCK_CHARS) -> Decontamination:
    """Drop the rows of ``docs`` whose text has an item of ``benchmark`` in it, found as in ``find_benchmark_items``.

    Items of fewer than ``TELLING_CHARS`` characters that over ``common_share`` of all documents have, three
    at least, are common phrases: documents stay for all that they hold them, and ``items`` marks them.
    Equal texts share one verdict. Rows without a text stay.
    """
    # Two digests stand for a text, so that verdicts join rows with any doc_id, or none.
    digests = {"_digest": F.xxhash64("text"), "_second": F.xxhash64(F.lit(1), "text")}
    hits = materialize(_search(docs.select("text", *[d.alias(name) for name, d in digests.items()]), benchmark, edit_percent, block_chars), "benchmark-hits")
    most = max(3, int(docs.count() * common_share))
    counts = hits.groupBy("item_id", "item_chars").agg(F.count("*").alias("documents"))
    items = counts.withColumn("common", (F.col("item_chars") < TELLING_CHARS) & (F.col("documents") > most))
    common = items.filter("common").select(F.col("item_id").alias("_item"), F.col("item_chars").alias("_chars"))
    telling = hits.join(common, F.col("item_id").eqNullSafe(F.col("_item")) & (F.col("item_chars") == F.col("_chars")), "left_anti")
    leaks = telling.select("_digest", "_second").distinct()
    return Decontamination(docs.withColumns(digests).join(leaks, list(digests), "left_anti").select(*docs.columns), items)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
