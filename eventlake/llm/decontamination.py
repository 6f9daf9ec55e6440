"""Finding benchmark passages in training texts, with built-in functions only.

The hashes of the benchmark's word windows are broadcast as a set. Every window of every text is
hashed and probed where the text is read. Only the hits go on, to be compared word for word with
the benchmark, so a collision of hashes cannot mark a text.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from eventlake.llm.rows import (
    map_span_gaps,
    content_key,
    total_span_length,
    let,
    merge_spans,
    span,
    spans_or_empty,
    enrich_by_key,
)
from eventlake.session import Scratch, materialize_as_parquet

# Every ASCII character but the letters and digits parts words. Java tests a list of single
# characters with one lookup, but ranges one after another.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# About 100 MB as a hash table. A benchmark with more windows is searched for in several scans.
MAX_BROADCAST_WINDOWS = 2_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """The ``key``, the ``spans`` of hit words and the sorted ``items`` of each contaminated row.

    ``benchmark`` has an ``item_id`` and a ``text``. An item's windows are its runs of ``window``
    words, or all its words if it has fewer; null and empty texts have none. A word is hit if it
    lies in any occurrence of a window. Items with the same id count as one, and an item with a null
    id hits words but is not listed. The other functions here take this result.
    """
    with Scratch(documents.sparkSession) as scratch:
        windows = scratch.write(_benchmark_windows(benchmark, window))
        count, lengths = windows.agg(F.count("*"), collect_set(size("window"))).first()
        texts = documents.select(
            content_key(doc_id, text).alias("key"), col(text).alias("text")
        )
        scans = max(1, -(-count // max_broadcast_windows))
        shares = (
            windows.filter(pmod("hash", lit(scans)) == scan) for scan in range(scans)
        )
        probed = [
            scratch.write(_probe(texts, share, lengths or [window])) for share in shares
        ]
        hits = reduce(DataFrame.union, probed).join(windows, ["hash", "window"])

        own_words = sequence("start", col("start") + size("window") - 1)
        by_text = hits.groupBy("key").agg(
            array_distinct(flatten(collect_set(own_words))).alias("places"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
        spans = merge_spans(transform("places", lambda place: span(place, place + 1)))
        return materialize_as_parquet(
            by_text.select("key", spans.alias("spans"), "items")
        )


def contamination_report(
    documents: DataFrame,
    found: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and ``items``.

    A null text has no words. Repeated rows stay repeated, and other columns are ignored.
    """
    sizes = documents.select(
        col(doc_id).alias("doc_id"),
        regexp_count(_text_or_empty(text), lit(f"[^{_SEPARATOR_CHARS}]+"))
        .cast("long")
        .alias("n_words"),
        content_key(doc_id, text).alias("key"),
    )

    def describe(fact: Column) -> dict[str, Column]:
        spans = spans_or_empty(fact["spans"])
        items = coalesce(fact["items"], array().cast("array<string>"))
        return {"n_hit": total_span_length(spans), "hit_spans": spans, "items": items}

    return enrich_by_key(sizes, col("key"), found, describe).drop("key")


def drop_contaminated(
    documents: DataFrame,
    found: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows without a hit, unchanged. That includes null and empty texts."""
    keys = found.select(col("key").alias("key"))
    return documents.join(
        keys, content_key(documents[doc_id], documents[text]) == keys.key, "anti"
    )


def cut_contaminated_spans(
    documents: DataFrame,
    found: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All rows, each without its hit words and the signs that follow them.

    The rest of a text keeps its case and spacing, and a text without hits is unchanged.
    """

    def cut(fact: Column) -> dict[str, Column]:
        def outside(pieces: Column) -> Column:
            def stretch(start: Column, stop: Column) -> Column:
                return F.slice(
                    pieces, (start + 1).cast("int"), (stop - start).cast("int")
                )

            return concat_ws(
                "", flatten(map_span_gaps(fact["spans"], size(pieces), stretch))
            )

        opening = regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0)
        pieces = regexp_extract_all(
            text, lit(f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"), 0
        )
        remainder = concat(opening, let(pieces, outside))
        return {text: when(fact.isNull(), col(text)).otherwise(remainder)}

    return enrich_by_key(documents, content_key(doc_id, text), found, cut)


def normalised_words(text: str) -> Column:
    """A text's words with A to Z lower-cased. Letters beyond ASCII keep their case."""
    value = _text_or_empty(text)
    ascii_only = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is many times faster, and does the same to a text that is all ASCII.
    lowered = when(length(value) == octet_length(value), lower(value)).otherwise(
        ascii_only
    )
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATOR_CHARS}]+"), 0)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``window`` with its ``hash`` and the ``items`` that have it."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        normalised_words("text").alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.select("item", "words", explode(starts).alias("start"))
        .select("item", F.slice("words", "start", window).alias("window"))
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(sort_array(collect_set("item")).alias("items"))
        .withColumn("hash", xxhash64("window"))
    )


def _probe(texts: DataFrame, windows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """The texts' windows of those lengths whose hashes are among those of ``windows``.

    This compiles to nested loops over one array of words; no row is made for a window that misses.
    """
    spare_words = size("words") - col("length")
    own_window = F.slice("words", col("start") + 1, "length")
    return (
        texts.select("key", explode(array(normalised_words("text"))).alias("words"))
        .withColumn("length", explode(lit(sorted(lengths))))
        .withColumn(
            "start", explode(when(spare_words >= 0, sequence(lit(0), spare_words)))
        )
        .withColumn("hash", xxhash64(own_window))
        .join(broadcast(windows.select("hash").distinct()), "hash")
        .select("key", "start", "hash", own_window.alias("window"))
    )


def _text_or_empty(text: str) -> Column:
    return coalesce(col(text), lit(""))
