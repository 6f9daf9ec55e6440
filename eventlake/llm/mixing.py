"""Mixing sources to target weights, with built-in functions only.

1. Each source's documents are shuffled and laid end to end, and that stream of words is packed
   into blocks of a fixed length.
2. The mix is a row of slots, cut into shards. Each slot draws a source with the chance of its
   share, so a shard's source counts are multinomial. The draws are conditioned on the totals of the
   whole mix, by using every quantile exactly once in a pseudorandom order. Shards thus vary by
   chance, but no source misses its target or passes its limit of repeats.
3. A source's slots are numbered through the shards, and each number is mapped to a block by a
   pseudorandom permutation, a new one for each pass over the source. So every block is used once
   before any is used again.
4. Slots and blocks are joined by index.

All randomness is a hash of the seed and the data, so reruns and retried tasks agree.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eventlake.llm.rows import content_key, let
from eventlake.operators.joins import broadcast_if_small, join_on
from eventlake.operators.ordered import RunningAggregate, with_preceding_aggregates
from eventlake.session import Scratch, shuffle_partitions, materialize_as_parquet

_WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 64
_INDICES_PER_ROW = 2**16
_DOCUMENTS_PER_SLICE = 64

# Gives the weight of each row of a table that has one row per ``source``.
Weights = Callable[[Column], Column]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, as three tables.

    - ``sources``: ``source``, ``source_size`` and ``target``, in words.
    - ``layout``: for each document its ``doc_id``, ``key``, ``source`` and ``size``, and its
      ``offset`` in its source's stream.
    - ``slots``: for each ``shard`` and ``slot`` the ``source``, the pass over it (``epoch``), the
      ``block`` and how many of its words are taken (``n_words``). That is the whole block, except
      at the end of a source's stream and of its target.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The runs that fill each slot: ``n_words`` words of a document, from its ``first``."""
        offset = col("offset")
        end = col("offset") + col("size")
        blocks = sequence(
            _div(offset, self.block_words), _div(end - 1, self.block_words)
        )
        spread = self.layout.filter("size > 0").withColumn("block", explode(blocks))
        block_start = col("block") * self.block_words
        start = greatest(offset, block_start)
        stop = least(end, block_start + col("n_words"))
        placed = join_on(spread, self.slots, ["source", "block"])
        runs = placed.withColumns({"first": start - offset, "n_words": stop - start})
        return runs.filter("n_words > 0")

    def usage(self) -> DataFrame:
        """One row per document: ``doc_id``, ``source``, ``size``, its source's ``source_size`` and
        ``target``, and ``taken``, the number of its words in the mix with repeats counted.
        """
        place = ["key", "source", "offset", "size"]
        taken = self.pieces().groupBy(*place).agg(F.sum("n_words").alias("taken"))
        used = join_on(self.layout, taken, place, "left").fillna(0, "taken")
        described = join_on(used, broadcast_if_small(self.sources), ["source"])
        return described.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def blocks(
        self, documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """The mix itself, from the documents that it was planned for.

        One row per ``shard`` and ``slot``: ``source``, ``epoch``, ``n_words``, the ``doc_ids`` in
        the block, and its ``text``, with a space between words and a line for each document.
        """
        run = struct(
            "shard", "slot", "source", "epoch", "offset", "doc_id", "first", "n_words"
        )
        wanted = (
            self.pieces().groupBy("key", "offset").agg(collect_list(run).alias("runs"))
        )
        texts = documents.select(
            content_key(doc_id, text).alias("key"), col(text).alias("text")
        )
        words = explode(array(regexp_extract_all("text", lit(_WORD), 0)))
        own_words = F.slice(
            "words", (col("first") + 1).cast("int"), col("n_words").cast("int")
        )
        line = struct("offset", "doc_id", concat_ws(" ", own_words).alias("text"))
        return (
            texts.dropDuplicates(["key"])
            .join(wanted, "key")
            .select("runs", words.alias("words"))
            .select("words", inline("runs"))
            .select("shard", "slot", "source", "epoch", "n_words", line.alias("line"))
            .repartition("shard", "slot")
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.sum("n_words").alias("n_words"),
                sort_array(collect_list("line")).alias("lines"),
            )
            .withColumn("doc_ids", col("lines.doc_id"))
            .withColumn("text", concat_ws("\n", "lines.text"))
            .drop("lines")
        )


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Deal the pattern out to the sources in code-point order, null last, as often as needed."""

    def weigh(source: Column) -> Column:
        place = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in pattern])[place % len(pattern)]

    return weigh


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times all the words, shared among the sources by ``weights``.

    No source's target is more than ``max_epochs`` times its size; what it cannot take goes to the
    others by weight. The mix takes each target to the nearest word.

    Null is a source like any other. A source without a positive weight gets nothing, and null or
    empty texts have size 0. Every row is a document of its own, repeated rows too. Other columns
    are ignored, and an empty table gives an empty mix.
    """
    size = regexp_count(coalesce(col(text), lit("")), lit(_WORD)).cast("long")
    measured = documents.select(
        col(doc_id).alias("doc_id"),
        content_key(doc_id, text).alias("key"),
        col(source).alias("source"),
        size.alias("size"),
    )
    with Scratch(documents.sparkSession) as scratch:
        sizes = scratch.write(
            measured.groupBy(*measured.columns).agg(F.count("*").alias("copies"))
        )
        totals = sizes.groupBy("source").agg(
            F.sum(sizes.size * sizes.copies).alias("source_size")
        )
        sources = materialize_as_parquet(
            _with_targets(totals, weights, budget, max_epochs)
        )
        layout = materialize_as_parquet(_assign_offsets(sizes, seed))
        draws = scratch.write(_sample_sources(sources, block_words, shard_blocks, seed))
        slots = materialize_as_parquet(_assign_blocks(draws, block_words, seed))
    return MixPlan(sources, layout, slots, block_words)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, sends ``index``.

    This is the swap-or-not shuffle, which works for any size and needs no table (Hoang, Morris and
    Rogaway, "An enciphering scheme based on a card shuffle", 2012).
    """

    def shuffle(own_key: Column) -> Column:
        def swap_or_not(place: Column, step: Column) -> Column:
            partner = pmod(xxhash64(own_key, step) % size - place, size)
            swaps = xxhash64(own_key, step, greatest(place, partner)) < 0
            return when(swaps, partner).otherwise(place)

        steps = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
        return aggregate(steps, index.cast("long"), swap_or_not)

    return let(key, shuffle)


def _with_targets(
    totals: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Share the budget out by water-filling. The windows here see one row per source.

    Sources fill up in the order of their limit per weight. Each prefix of that order, taken as
    full, implies some words per weight for the rest, and the true figure is the greatest of those.
    """
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")
    everything = Window.partitionBy()
    in_order = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "source")
    full = F.sum(limit).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - limit
    open_weight = F.sum(weight).over(everything) + weight
    open_weight -= F.sum(weight).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    words = budget * F.sum("source_size").over(everything)
    return (
        totals.withColumn(
            "weight", greatest(weights(col("source")).cast("double"), lit(0.0))
        )
        .withColumn(
            "level", when(weight > 0, (words - full) / open_weight).otherwise(0.0)
        )
        .withColumn("target", least(limit, weight * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _assign_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Give each document its ``offset`` in a stream that is ordered by a hash.

    The running sum is sliced by the hash's leading bits, so a large source is shared by all tasks.
    """
    slices = max(sizes.count() // _DOCUMENTS_PER_SLICE, 1)
    shuffled = sizes.withColumn("order", xxhash64(lit(seed), "key"))
    slice_by = shiftright("order", 64 - min(slices.bit_length(), 18))
    words = {"before": RunningAggregate(F.sum, col("size") * col("copies"))}
    summed = with_preceding_aggregates(
        shuffled, ["source"], ["order", "key"], slice_by, words
    )
    offset = coalesce("before", lit(0)) + col("copy") * col("size")
    each_copy = _explode_with_index(summed, col("copies"), "copy")
    return each_copy.select("doc_id", "key", "source", "size", offset.alias("offset"))


def _sample_sources(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """For each ``shard`` and ``source``, the ``slots`` that drew it; their number is its count."""
    size = col("source_size")
    quota = F.round("target").cast("long")
    whole_passes = _div(quota, size) * _block_count(size, block_words)
    blocks = whole_passes + _block_count(quota % size, block_words)
    up_to_here = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    quantiles = sources.filter(quota > 0).select(
        "source",
        "source_size",
        quota.alias("quota"),
        blocks.alias("blocks"),
        (F.sum(blocks).over(up_to_here) - blocks).alias("lowest"),
        F.sum(blocks).over(Window.partitionBy()).alias("total"),
    )
    place = permute_index(col("lowest") + col("ticket"), col("total"), lit(seed))
    return (
        _explode_with_index(quantiles, col("blocks"), "ticket")
        .withColumn("place", explode(array(place)))
        .withColumn("shard", _div(col("place"), shard_blocks))
        .groupBy("source", "source_size", "quota", "shard")
        .agg(sort_array(collect_list(col("place") % shard_blocks)).alias("slots"))
    )


def _assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Number each source's slots through the shards, and send the numbers to blocks.

    A stream's last block may be short. It stays last in every pass, so that the words taken before
    any slot follow from its number alone.
    """
    counts = {"before": RunningAggregate(F.sum, F.size("slots").cast("long"))}
    numbered = with_preceding_aggregates(
        draws, ["source"], ["shard"], _div(col("shard"), 4096), counts
    )
    size, place = col("source_size"), col("place")
    number = coalesce("before", lit(0)) + col("turn")
    per_epoch = _block_count(size, block_words)
    full_blocks = _div(size, block_words)
    shuffled = permute_index(place, full_blocks, xxhash64(lit(seed), "source", "epoch"))
    left = least(size, col("quota") - col("epoch") * size) - place * block_words
    return (
        numbered.select("*", posexplode("slots").alias("turn", "slot"))
        .withColumns({"epoch": _div(number, per_epoch), "place": number % per_epoch})
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            when(place < full_blocks, shuffled).otherwise(place).alias("block"),
            least(left, lit(block_words)).alias("n_words"),
        )
    )


def _explode_with_index(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Each row ``count`` times, numbered from 0. A large count is divided among tasks first."""
    firsts = sequence(lit(0), count - 1, lit(_INDICES_PER_ROW))
    parts = rows.withColumn(name, explode(firsts))
    spread = parts.repartition(shuffle_partitions(rows.sparkSession))
    own = sequence(name, least(col(name) + _INDICES_PER_ROW, count) - 1)
    return spread.withColumn(name, explode(own))


def _block_count(words: Column, block_words: int) -> Column:
    return _div(words + block_words - 1, block_words)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
