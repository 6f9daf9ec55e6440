"""Exact substring deduplication using suffix arrays built column by column.

A *window* is a substring of the given length at some position in a text. It is repeated if its
suffix shares a prefix of that length with a neighbour in the suffix array. A single corpus-wide
array would need one pass per byte of the longest text, each rewriting all the data. Instead, the
corpus is partitioned into many collections of short strings, with equal windows always co-located:

1. A window's *anchor* (minimizer) is its lowest-hash substring of two thirds its length. Equal
   windows have equal anchors, and consecutive windows usually share one. A run of windows with the
   same anchor is a *fragment*, at most a third longer than a window.
2. Fragments are grouped by anchor and deduplicated by 128-bit digest, keeping an occurrence count.
   A group needs no index if it has one distinct fragment or if all its fragments have duplicates:
   the counts already determine which windows are repeated.
3. The remaining groups are batched into collections, each indexed by ``bwt``. An anchor is
   contained in every window of its fragment, so it is replaced with an ID of a few symbols.
4. Oversized groups, such as those from the many different boundaries of a common passage, are split
   recursively with longer anchors. In the worst case the anchor is the entire window.

Texts are shuffled only to fetch the fragments for step 3 and to remove the repeated spans.
Word-level matching follows the same steps after encoding each word as a fixed-width code. Each code
is one *symbol* of ``unit`` bytes, and lengths and positions are measured in symbols.
"""

import itertools
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from eventlake.llm.bwt import build_index
from eventlake.llm.rows import (
    map_span_gaps,
    content_key,
    total_span_length,
    let,
    merge_spans,
    sections,
    span,
    spans_or_empty,
    text_bytes,
    unique_column_name,
    rebatch_by_key,
    enrich_by_key,
    with_text_columns,
)
from eventlake.session import Scratch, shuffle_partitions, materialize_as_parquet
from eventlake.sources.folders import Folder

# Each row covers windows ``start`` to ``stop`` of the text ``key``: one fragment of ``windows``
# windows, or several consecutive duplicates of it. ``copies`` includes duplicates of the whole
# text, and ``lead`` is the anchor's offset within the fragment, in symbols.
_FRAGMENT_COLUMNS = {
    "key": "binary",
    "copies": "long",
    "anchor": "long",
    "digest": "binary",
    "start": "long",
    "stop": "long",
    "windows": "long",
    "lead": "long",
}
_WINDOWS_PER_SECTION = 2**17
_STRINGS_PER_COLLECTION = 2048
_MAX_GROUP_SIZE = 1024
_HASH_BASE = 0x9E3779B97F4A7C15
_ALL_WINDOWS = 2**40
_CODE_BYTES = 4
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Maps the hex digits of an anchor ID to symbols that cannot collide with any byte value.
_NAME_DIGITS = str.maketrans("0123456789abcdef", "".join(map(chr, range(256, 272))))

# Word symbols start above the anchor ID digits and the Unicode surrogate range.
_FIRST_SYMBOL_CODE_POINT = 0xE000

# Optional encoder applied to each text before searching.
_Recode = Callable[[bytes], bytes] | None


def find_repeats(
    documents: DataFrame,
    length: int = 400,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_group: int = _MAX_GROUP_SIZE,
) -> DataFrame:
    """Return the ``key`` and maximal repeated byte ``spans`` of each row that has repeats.

    A byte is repeated if it is in a substring of ``length`` bytes that also occurs elsewhere.
    Occurrences may be in the same text and may overlap, but never cross a text boundary. Each row
    is a separate document regardless of its id, so duplicate rows match each other. Null text is
    treated as empty. ``max_group`` limits how many fragments with the same anchor are indexed
    together; it does not affect the result.
    """
    if length < 1 or max_group < 2:
        raise ValueError("length must be at least 1 and max_group at least 2")
    texts = _keyed_texts(documents, doc_id, text)
    with Scratch(documents.sparkSession) as scratch:
        eligible_texts = texts.filter(F.length("data") >= length)
        windows = _repeated_windows(
            eligible_texts, length, length // 3 + 1, max_group, scratch
        )
        byte_spans = collect_set(span(col("start"), col("stop") + length - 1))
        spans_df = windows.groupBy("key").agg(byte_spans.alias("spans"))
        return materialize_as_parquet(
            spans_df.select("key", merge_spans(col("spans")).alias("spans"))
        )


def find_repeated_words(
    documents: DataFrame,
    words: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_group: int = _MAX_GROUP_SIZE,
) -> DataFrame:
    """Like ``find_repeats``, but match passages of ``words`` words regardless of byte length.

    Words are split on any run of ASCII whitespace and compared by 32-bit checksum. Spans are byte
    ranges aligned to word boundaries. Null text has no words, and duplicate rows match each other.
    """
    texts = _keyed_texts(documents, doc_id, text)
    with Scratch(documents.sparkSession) as scratch:
        word_spans = scratch.write(
            _repeated_word_spans(texts, words, max_group, scratch)
        )
        return materialize_as_parquet(
            _to_byte_spans(texts.join(word_spans, "key")).distinct()
        )


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    *,
    words: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate every row with the results of ``find_repeats``, counting all occurrences.

    Adds or overwrites ``removed_spans``, ``n_removed`` (their total length) and ``kept_bytes`` (the
    remaining bytes concatenated). Setting ``words`` also adds ``n_repeated_words``, the number of
    words matched by ``find_repeated_words``, without changing what is removed.
    """

    def build_repeat_columns(match: Column) -> dict[str, Column]:
        spans = spans_or_empty(match["spans"])
        kept_bytes = let(
            text_bytes(text), lambda data: _text_outside_spans(data, spans, False)
        ).cast("binary")
        columns = {
            "removed_spans": spans,
            "n_removed": total_span_length(spans),
            "kept_bytes": kept_bytes,
        }
        if words is not None:
            columns["n_repeated_words"] = coalesce(match["n_words"], lit(0))
        return columns

    repeats = find_repeats(documents, length, doc_id=doc_id, text=text)
    if words is not None:
        with Scratch(documents.sparkSession) as scratch:
            word_spans = _repeated_word_spans(
                _keyed_texts(documents, doc_id, text), words, _MAX_GROUP_SIZE, scratch
            )
            counts = word_spans.select(
                "key", total_span_length(col("spans")).alias("n_words")
            )
            repeats = materialize_as_parquet(repeats.join(counts, "key", "full"))
    return enrich_by_key(
        documents, content_key(doc_id, text), repeats, build_repeat_columns
    )


def strip_repeated_spans(
    documents: DataFrame,
    length: int = 400,
    *,
    words: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    size: str | None = None,
) -> DataFrame:
    """Remove the spans matched by ``find_repeats`` from each text, keeping the same columns.

    If ``words`` is set, matches from ``find_repeated_words`` are removed too; both searches run on
    the original texts. A partially covered character is removed entirely. Rows left with only
    whitespace by the removal are dropped. If the ``size`` column exists, it is updated to the
    character count of each modified text.
    """
    stripped_col = unique_column_name(documents, "_rest")

    def strip_spans(match: Column) -> dict[str, Column]:
        stripped = let(
            text_bytes(text),
            lambda data: _text_outside_spans(data, match["spans"], True),
        )
        return {stripped_col: explode(array(when(match.isNotNull(), stripped)))}

    repeats = find_repeats(documents, length, doc_id=doc_id, text=text)
    if words is not None:
        repeats = _union_spans(
            repeats, find_repeated_words(documents, words, doc_id=doc_id, text=text)
        )
    enriched = enrich_by_key(documents, content_key(doc_id, text), repeats, strip_spans)
    updates = {text: coalesce(stripped_col, text)}
    if size in documents.columns:
        updates[size] = coalesce(
            F.length(stripped_col).cast(documents.schema[size].dataType), size
        )
    return (
        enriched.filter(isnull(stripped_col) | col(stripped_col).rlike(r"\S"))
        .withColumns(updates)
        .drop(stripped_col)
    )


def _keyed_texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    key = content_key(doc_id, text)
    data = text_bytes(text)
    return documents.select(
        key.alias("key"), lit(1).alias("copies"), data.alias("data")
    )


def _repeated_word_spans(
    texts: DataFrame, words: int, max_group: int, scratch: Scratch
) -> DataFrame:
    """Return the ``key`` and maximal ``spans``, as word offsets, of each text with repeats."""
    if words < 1 or max_group < 2:
        raise ValueError("words must be at least 1 and max_group at least 2")
    choices = words // 3 + 1
    windows = _repeated_windows(
        texts, words, choices, max_group, scratch, _CODE_BYTES, _encode_words
    )
    word_spans = collect_set(span(col("start"), col("stop") + words - 1))
    spans_df = windows.groupBy("key").agg(word_spans.alias("spans"))
    return spans_df.select("key", merge_spans(col("spans")).alias("spans"))


def _repeated_windows(
    texts: DataFrame,
    length: int,
    choices: int,
    max_group: int,
    scratch: Scratch,
    unit: int = 1,
    encoder: _Recode = None,
) -> DataFrame:
    """Return disjoint ranges of repeated windows, ``start`` to ``stop``, for each text ``key``.

    ``texts`` has the columns ``key``, ``copies`` and ``data``. ``choices`` is the number of
    candidate anchor positions in a window.
    """
    fragments = scratch.write(_extract_fragments(texts, length, choices, unit, encoder))
    copies = F.sum("copies").alias("copies")
    repeated_anchors = scratch.write(
        fragments.groupBy("anchor").agg(copies).filter("copies > 1")
    )
    candidates = scratch.write(fragments.join(repeated_anchors, "anchor", "left_semi"))
    example = F.min(struct("key", "start", "windows", "lead")).alias("example")
    deduped = scratch.write(candidates.groupBy("anchor", "digest").agg(copies, example))

    groups = deduped.groupBy("anchor").agg(
        count("*").alias("size"), F.min("copies").alias("few")
    )
    groups_to_index = scratch.write(groups.filter("size > 1 AND few = 1").drop("few"))
    unresolved = deduped.join(groups_to_index, "anchor")
    index_input = scratch.write(
        _with_fragment_bytes(unresolved, texts, length, unit, encoder)
    )

    is_oversized = (col("size") > max_group) & lit(choices > 1)
    full_repeats = deduped.filter("copies > 1").select(
        "digest", lit(0), lit(_ALL_WINDOWS)
    )
    repeats = _search(
        index_input.filter(~is_oversized), length, choices, unit, scratch
    ).union(full_repeats)
    oversized = index_input.filter(is_oversized).select(
        col("digest").alias("key"), "copies", "data"
    )
    if not groups_to_index.filter(is_oversized).isEmpty():
        subgroup_repeats = _repeated_windows(
            oversized, length, max(1, choices // 11), max_group, scratch, unit
        )
        repeats = repeats.union(
            subgroup_repeats.join(oversized.filter("copies = 1"), "key", "left_semi")
        )

    return candidates.join(repeats.toDF("digest", "first", "end"), "digest").select(
        "key",
        (col("start") + col("first")).alias("start"),
        least("stop", col("start") + col("end")).alias("stop"),
    )


def _extract_fragments(
    texts: DataFrame, length: int, choices: int, unit: int, encoder: _Recode
) -> DataFrame:
    def fragment_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragmenter = _Fragmenter(length, choices, unit)
        buffer = []
        num_fragments = 0
        for batch in batches:
            for key, copies, data in zip(*batch.columns):
                encoded = encoder(data.as_py()) if encoder else data.as_py()
                for fragments in fragmenter.cuts(key.as_py(), copies.as_py(), encoded):
                    buffer.append(fragments)
                    num_fragments += len(fragments.digests)
                    if num_fragments >= 20_000:
                        yield _to_record_batch(buffer)
                        buffer, num_fragments = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FRAGMENT_COLUMNS.items()
    )
    return texts.select("key", "copies", "data").mapInArrow(fragment_partition, schema)


class _SectionFragments(NamedTuple):
    """The fragments of one section of a text, in columnar form."""

    key: bytes
    copies: int
    digests: list[bytes]
    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    leads: np.ndarray


def _to_record_batch(section_fragments: list[_SectionFragments]) -> pa.RecordBatch:
    """Build a ``_FRAGMENT_COLUMNS`` batch, collapsing consecutive duplicates within a section."""
    keys, copies, digests, *numeric_columns = zip(*section_fragments)
    anchors, starts, stops, anchor_offsets = map(np.concatenate, numeric_columns)
    section_ids = np.repeat(np.arange(len(section_fragments)), list(map(len, digests)))
    flat_digests = np.frombuffer(b"".join(map(b"".join, digests)), "S16")
    is_boundary = (flat_digests[1:] != flat_digests[:-1]) | (
        section_ids[1:] != section_ids[:-1]
    )
    bounds = np.flatnonzero(np.concatenate(([True], is_boundary, [True])))
    run_starts = bounds[:-1]
    return pa.record_batch(
        {
            "key": pa.array(keys).take(section_ids[run_starts]),
            "copies": np.array(copies)[section_ids[run_starts]] * np.diff(bounds),
            "anchor": anchors[run_starts],
            "digest": pa.array(flat_digests[run_starts], pa.binary(16)).cast(
                pa.binary()
            ),
            "start": starts[run_starts],
            "stop": stops[bounds[1:] - 1],
            "windows": stops[run_starts] - starts[run_starts],
            "lead": anchor_offsets[run_starts],
        }
    )


class _Fragmenter:
    """Splits texts into fragments using a polynomial rolling hash of each candidate anchor."""

    def __init__(self, length: int, choices: int, unit: int) -> None:
        self._length = length
        self._choices = choices
        self._unit = unit
        size = _WINDOWS_PER_SECTION + length
        self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            size, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._places = np.arange(size, dtype=np.uint64)

    def cuts(self, key: bytes, copies: int, data: bytes) -> Iterator[_SectionFragments]:
        """Yield the fragments of a text, one section at a time."""
        overlap, unit = self._length - 1, self._unit
        symbols = np.frombuffer(data, f"<u{unit}")
        for offset in range(0, len(symbols) - overlap, _WINDOWS_PER_SECTION):
            section = symbols[offset : offset + _WINDOWS_PER_SECTION + overlap]
            anchors, anchor_offsets, bounds = self._runs(section)
            bounds += offset
            digests = [
                xxhash.xxh3_128_digest(data[start : stop + overlap * unit])
                for start, stop in itertools.pairwise((bounds * unit).tolist())
            ]
            yield _SectionFragments(
                key, copies, digests, anchors, bounds[:-1], bounds[1:], anchor_offsets
            )

    def _runs(self, section: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hashes, anchor offsets and bounds of a section's runs of windows."""
        size = len(section)
        width = self._length - self._choices + 1
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(section * self._inverse_powers[:size], out=prefix_sums[1:])
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * self._powers[
            width : size + 1
        ]
        # Pack the position into the low bits so the minimum breaks ties by leftmost position.
        minima = hashes >> 32 << 32 | self._places[: len(hashes)]
        covered = 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        bounds = np.flatnonzero(
            np.concatenate(([True], minima[1:] != minima[:-1], [True]))
        )
        positions = minima[bounds[:-1]].astype(np.uint32)
        return hashes[positions].view(np.int64), positions - bounds[:-1], bounds


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, length: int, unit: int, encoder: _Recode
) -> DataFrame:
    """Fetch each fragment's bytes from the text referenced by its ``example`` column."""
    metadata_cols = ("anchor", "size", "digest", "copies")
    ref = struct(*metadata_cols, "example.start", "example.windows", "example.lead")
    refs_by_text = fragments.groupBy(col("example.key")).agg(
        collect_list(ref).alias("wanted")
    )
    num_symbols = col("windows") + length - 1
    fragment_bytes = substring("data", col("start") * unit + 1, num_symbols * unit)
    source_texts = texts.select("key", "data").join(
        refs_by_text.hint("shuffle_hash"), "key"
    )
    if encoder:
        source_texts = with_text_columns(
            source_texts,
            "data",
            lambda batch: [list(map(encoder, batch))],
            "data binary",
        )
    return (
        source_texts.select("data", inline("wanted"))
        .select(*metadata_cols, "lead", fragment_bytes.alias("data"))
        .distinct()
    )


def _search(
    fragments: DataFrame, length: int, choices: int, unit: int, scratch: Scratch
) -> DataFrame:
    """Index whole anchor groups and return repeated window ranges in fragments that occur once."""
    folder = Folder.at(fragments.sparkSession, scratch.new_path())
    folder.create()

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in rebatch_by_key(batches, "anchor", _STRINGS_PER_COLLECTION):
            encoded, window_len = _encode_anchors(collection, length, choices, unit)
            index = build_index(encoded, folder, window_len)
            row_ids = np.repeat(np.arange(len(index.lengths)), index.lengths)
            is_unique = collection["copies"].to_numpy() == 1
            match_ids = np.where(
                (index.longest_repeats() >= window_len) & is_unique[row_ids],
                row_ids,
                -1,
            )
            bounds = np.flatnonzero(np.diff(match_ids, prepend=-1, append=-1))
            is_repeat = match_ids[bounds[:-1]] >= 0
            starts = bounds[:-1][is_repeat]
            stops = bounds[1:][is_repeat]
            offsets = (np.cumsum(index.lengths) - index.lengths)[row_ids[starts]]
            runs = [
                collection["digest"].take(row_ids[starts]),
                starts - offsets,
                stops - offsets,
            ]
            yield from pa.table(runs, ["digest", "start", "stop"]).to_batches()

    return (
        fragments.select("anchor", "digest", "copies", "lead", "data")
        .repartition(shuffle_partitions(fragments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "digest binary, start long, stop long")
    )


def _encode_anchors(
    collection: pa.Table, length: int, choices: int, unit: int
) -> tuple[list[str], int]:
    """Dictionary-encode the anchors and return the encoded fragments and new window length."""
    width = length - choices + 1
    id_length = len(f"{len(collection):x}")
    anchor_ids: dict[bytes, int] = {}
    symbol_tables = defaultdict(lambda: [{} for _ in range(2 * (choices - 1))])
    encoded = []
    for data, offset in zip(
        collection["data"].to_pylist(), collection["lead"].to_pylist()
    ):
        start = offset * unit
        stop = (offset + width) * unit
        anchor_id = anchor_ids.setdefault(data[start:stop], len(anchor_ids))
        encoded_id = f"{anchor_id:0{id_length}x}".translate(_NAME_DIGITS)
        context = data[:start] + data[stop:]
        if unit == 1:
            symbols = context.decode("latin-1")
        else:
            symbols = _codes_to_symbols(
                context, symbol_tables[anchor_id][choices - 1 - offset :]
            )
        encoded.append(symbols[:offset] + encoded_id + symbols[offset:])
    return encoded, length - width + id_length


def _codes_to_symbols(codes: bytes, symbol_tables: list[dict[int, int]]) -> str:
    """Map each word code to a character, updating the per-position ``symbol_tables`` in place.

    Equal windows have the same anchor offset, so a word only needs to be distinguished from other
    words at the same position relative to that anchor. This keeps the index's alphabet small.
    """
    pairs = zip(symbol_tables, memoryview(codes).cast("I"))
    return "".join(
        [
            chr(table.setdefault(code, _FIRST_SYMBOL_CODE_POINT + len(table)))
            for table, code in pairs
        ]
    )


def _encode_words(text: bytes) -> bytes:
    """Encode each word as its four-byte CRC32 checksum."""
    words = itertools.chain.from_iterable(map(bytes.split, sections(text)))
    return np.fromiter(map(zlib.crc32, words), "<u4").tobytes()


def _to_byte_spans(word_spans: DataFrame) -> DataFrame:
    """Return ``key`` and ``spans``, converting word offsets to byte offsets in ``data``."""

    def convert_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans_by_row = batch["spans"].to_pylist()
            for data, spans in zip(batch["data"], spans_by_row):
                in_word = _IS_WORD_BYTE[np.frombuffer(data.as_buffer(), np.uint8)]
                bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
                for s in spans:
                    s.update(
                        start=bounds[2 * s["start"]], stop=bounds[2 * s["stop"] - 1]
                    )
            spans = pa.array(spans_by_row, batch["spans"].type)
            yield pa.record_batch({"key": batch["key"], "spans": spans})

    schema = "key binary, spans array<struct<start bigint, stop bigint>>"
    return word_spans.select("key", "data", "spans").mapInArrow(convert_offsets, schema)


def _union_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``spans`` of both DataFrames into maximal spans for each ``key``."""
    combined = (
        left.union(right)
        .groupBy("key")
        .agg(flatten(collect_list("spans")).alias("spans"))
    )
    # Sorting starts and stops independently preserves coverage and eliminates nested spans.
    sorted_spans = zip_with(sort_array("spans.start"), sort_array("spans.stop"), span)
    return combined.select("key", merge_spans(sorted_spans).alias("spans"))


def _text_outside_spans(data: Column, spans: Column, align_to_chars: bool) -> Column:
    """Concatenate the bytes outside the spans into a string."""

    def nearest_char_boundary(position: Column, direction: int) -> Column:
        boundary = position + 3 * direction
        for distance in (2, 1, 0):
            byte = substring(data, position + distance * direction + 1, 1)
            is_continuation = byte.between(lit(b"\x80"), lit(b"\xbf"))
            boundary = when(is_continuation, boundary).otherwise(
                position + distance * direction
            )
        return boundary

    def extract_gap(start: Column, stop: Column) -> Column:
        if align_to_chars:
            start = nearest_char_boundary(start, 1)
            stop = nearest_char_boundary(stop, -1)
        return substring(data, start + 1, stop - start).cast("string")

    return concat_ws("", map_span_gaps(spans, F.length(data), extract_gap))
