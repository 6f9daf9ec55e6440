"""Detect duplicate files written by reruns of a non-idempotent job.

Events have no ID, so identical rows are not necessarily duplicates. Deduplication is therefore per
file: a file is superseded if its rows are a multiset subset of one later file in its partition.

Each partition's files are numbered newest first and grouped into *blocks* of 64. A bitmap records
which files in a block contain a row, so ANDing the bitmaps of a file's rows yields its supersets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_and,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from eventlake.operators.joins import broadcast_if_small, join_on
from eventlake.schemas import PARTITION_KEYS
from eventlake.session import Scratch, materialize, overridden, shuffle_partitions
from eventlake.sources.file_table import FileTable
from eventlake.sources.lake import normalize_empty_application

_FILE_KEYS = (*PARTITION_KEYS, "file_name")
_FILE_ID_COLUMNS = ["partition", "file"]
_FILES_PER_BLOCK = 64

# Each pass increases the number of blocks searched for unresolved files by this factor.
_BLOCK_GROWTH_FACTOR = 8

# Number of a file's rarest rows that must match in a block before all its rows are checked.
_PREFILTER_ROWS = 16

# A row takes a few bytes in Parquet but hundreds in a hash table. Based on on-disk size, Spark
# would assign millions of rows to each task and broadcast entire tables.
_SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8m",
}
_ROWS_PER_TASK = 500_000


def find_superseded_files(rows: DataFrame) -> DataFrame:
    """Return each file's ``events`` count and its latest superseding file as ``superseded_by``.

    ``rows`` are lake rows with ``file_name`` and ``written_at``. Files are never compared pairwise.
    A file with a row that appears in no later file is ruled out immediately. The rest are checked
    only against blocks containing their rarest row, newest first, until a superset is found. For
    any chain of reruns, the first attempt succeeds.
    """
    keyed = rows.select(
        struct(*PARTITION_KEYS).alias("partition"),
        struct("timestamp", "type").alias("row"),
        "file_name",
        "written_at",
    )
    newest_first = Window.partitionBy("partition").orderBy(
        desc("written_at"), desc("file_name")
    )
    files = broadcast_if_small(
        keyed.groupBy("partition", "file_name")
        .agg(count("*").alias("events"), F.max("written_at").alias("written_at"))
        .withColumn("file", row_number().over(newest_first) - 1)
    )
    spark = rows.sparkSession
    num_partitions = max(shuffle_partitions(spark), rows.count() // _ROWS_PER_TASK)
    settings = _SMALL_TASK_SETTINGS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    with Scratch(spark) as scratch, overridden(spark, settings):
        matches = _find_superseding_files(
            scratch.write(_count_shared_rows(keyed, files)), scratch
        )
        names = files.select(*_FILE_ID_COLUMNS, "file_name").toDF(
            "partition", "other", "superseded_by"
        )
        superseded = materialize(matches.join(names, ["partition", "other"]))
    return files.join(superseded, _FILE_ID_COLUMNS, "left").select(
        "partition.*", "file_name", "events", "superseded_by"
    )


def drop_rerun_files(rows: DataFrame, target: FileTable) -> DataFrame:
    """Write the rows of all files that are not superseded to the ``target`` lake.

    Returns the ``find_superseded_files`` report.
    """
    report = materialize(find_superseded_files(rows))
    superseded = report.filter(col("superseded_by").isNotNull()).select(*_FILE_KEYS)
    deduplicated = join_on(
        rows, broadcast_if_small(superseded), _FILE_KEYS, "left_anti"
    )
    target.replace_partitions(normalize_empty_application(deduplicated))
    return report


def _count_shared_rows(keyed: DataFrame, files: DataFrame) -> DataFrame:
    """Count the ``copies`` per file of each row that appears in more than one file.

    ``later_holders`` counts the later files containing the row, and ``place`` ranks the blocks
    containing it. Each window partition has at most one entry per file.
    """
    row_window = Window.partitionBy("partition", "row")
    row_counts = keyed.groupBy("partition", "file_name", "row").agg(
        count("*").alias("copies")
    )
    return (
        join_on(row_counts, files, ["partition", "file_name"])
        .select(*_FILE_ID_COLUMNS, "events", "row", "copies")
        .withColumn("block", floor(col("file") / _FILES_PER_BLOCK))
        .withColumn(
            "later_holders", row_number().over(row_window.orderBy("block", "file")) - 1
        )
        .withColumn("place", dense_rank().over(row_window.orderBy("block")))
        .withColumn("holders", count("*").over(row_window))
        .filter("holders > 1")
        .drop("holders")
    )


def _find_superseding_files(shared_rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each file's latest superseding file (``other``), searching more blocks on each pass."""
    unresolved = scratch.write(
        shared_rows.groupBy(*_FILE_ID_COLUMNS, "events")
        .agg(
            F.sum("copies").alias("shared_events"),
            min_by(struct("row", "place", "later_holders"), "later_holders").alias(
                "rarest"
            ),
        )
        .filter("shared_events = events AND rarest.later_holders > 0")
        .select(*_FILE_ID_COLUMNS, "rarest.row", col("rarest.place").alias("own_place"))
    )
    inverted_index = scratch.write(_build_inverted_index(shared_rows))
    rarity = row_number().over(
        Window.partitionBy(*_FILE_ID_COLUMNS).orderBy("later_holders", "row")
    )
    rarest_rows = shared_rows.withColumn("rarity", rarity).filter(
        col("rarity") <= _PREFILTER_ROWS
    )

    block_start = col("block") * _FILES_PER_BLOCK
    latest_match = F.min(block_start + _lowest_set_bit(col("suspects")))
    later_files_mask = when(
        col("file") < block_start + _FILES_PER_BLOCK, _mask_below("file")
    ).otherwise(-1)
    results, blocks_searched = [], 0
    while not results or not unresolved.isEmpty():
        block_limit = max(1, blocks_searched * _BLOCK_GROWTH_FACTOR)
        block_ranks = sequence(
            lit(blocks_searched + 1), least("own_place", lit(block_limit))
        )
        candidates = (
            unresolved.withColumn("place", explode(block_ranks))
            .join(inverted_index, ["partition", "row", "place"])
            .select(*_FILE_ID_COLUMNS, "block", later_files_mask.alias("suspects"))
        )
        if blocks_searched:
            candidates = _filter_candidates(candidates, rarest_rows, inverted_index)
        matches = _filter_candidates(candidates, shared_rows, inverted_index)
        results.append(
            scratch.write(
                matches.groupBy(*_FILE_ID_COLUMNS).agg(latest_match.alias("other"))
            )
        )
        unmatched = unresolved.join(results[-1], _FILE_ID_COLUMNS, "left_anti")
        unresolved = unmatched.filter(col("own_place") > block_limit)
        blocks_searched = block_limit
    return reduce(DataFrame.unionByName, results)


def _build_inverted_index(shared_rows: DataFrame) -> DataFrame:
    """Map each row and block to ``offers``, a list of one ``files`` bitmap per ``copies`` count."""
    return (
        shared_rows.repartition("partition", "row", "block")
        .groupBy("partition", "row", "block", "place", "copies")
        .agg(bit_or(_shift_to_file_bit(1, col("file"))).alias("files"))
        .groupBy("partition", "row", "block", "place")
        .agg(collect_list(struct("copies", "files")).alias("offers"))
    )


def _filter_candidates(
    candidates: DataFrame, required_rows: DataFrame, inverted_index: DataFrame
) -> DataFrame:
    """Narrow each ``suspects`` bitmap to the files with enough copies of all ``required_rows``.

    Candidates whose bitmap becomes empty are dropped.
    """
    postings = F.filter("offers", lambda posting: posting["copies"] >= col("copies"))
    file_mask = aggregate(
        postings["files"], lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)
    )
    remaining = col("suspects").bitwiseAND(coalesce(file_mask, lit(0)))
    return (
        required_rows.select(*_FILE_ID_COLUMNS, "row", "copies")
        .join(candidates, _FILE_ID_COLUMNS)
        .join(inverted_index, ["partition", "row", "block"], "left")
        .groupBy(*_FILE_ID_COLUMNS, "block")
        .agg(bit_and(remaining).alias("suspects"))
        .filter("suspects != 0")
    )


def _shift_to_file_bit(bits: int, file: Column) -> Column:
    """Shift ``bits`` left by the file's position within its block."""
    return call_function("shiftleft", lit(bits).cast("long"), file % _FILES_PER_BLOCK)


def _mask_below(file: str) -> Column:
    return bitwise_not(_shift_to_file_bit(-1, col(file)))


def _lowest_set_bit(bits: Column) -> Column:
    positions = sequence(lit(0), lit(_FILES_PER_BLOCK - 1))
    return array_min(F.filter(positions, lambda position: bit_get(bits, position) == 1))
