"""Bounded, deterministic sampling of labelled rows for classifier training."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_set,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    size,
    xxhash64,
)

from eventlake.llm.rows import text_bytes

_DRAW_RANGE = 2**62


def stratified_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota per non-null ``label``.

    Rows are ranked by a hash of their content, which is added as ``draw``. Each class is
    downsampled to roughly its quota before the shuffle, so class size does not matter.
    """
    hashed_df = df.dropna(subset="label").withColumn(
        "draw", pmod(xxhash64("*"), lit(_DRAW_RANGE))
    )
    label_counts = (
        hashed_df.groupBy("label").agg(approx_count_distinct("draw")).take(max_rows + 1)
    )
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not label_counts:
        return hashed_df.limit(0)
    quota = max_rows // len(label_counts)
    labels = array(*(lit(label) for label, _ in label_counts))
    fractions = array(*(lit((1.3 * quota + 20) / count) for _, count in label_counts))
    sampled_df = hashed_df.filter(
        col("draw") / _DRAW_RANGE < map_from_arrays(labels, fractions)[hashed_df.label]
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        sampled_df.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= quota)
        .drop("place")
    )


def labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Join a sample of at most ``max_rows`` labels to documents; return ``text`` and ``label``.

    Sampling before the join bounds the broadcast side and avoids shuffling the texts.
    """
    labels_df = labels.select(col(doc_id).alias("id"), col(label).alias("label"))
    sampled_df = broadcast(stratified_sample(labels_df.dropna(), max_rows))
    texts_df = documents.select(col(doc_id).alias("id"), "text")
    return texts_df.join(sampled_df, "id").select("text", "label")


def sample_training_texts(
    examples: DataFrame, text: str, label: str, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list[Any]]:
    """Collect a sample of distinct, untruncated texts and labels within the row and byte limits.

    Every label has the same quota. A text that would fill its label's byte quota alone is skipped.
    """
    df = examples.select(text_bytes(text).alias("text"), col(label).alias("label"))
    num_bytes = length("text")
    # The unpartitioned window only processes the sampled rows.
    byte_quota = max_bytes / size(collect_set("label").over(Window.partitionBy()))
    cumulative_bytes = F.sum(num_bytes).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = (
        stratified_sample(df.filter(num_bytes <= max_bytes), max_rows)
        .withColumn("room", byte_quota)
        .filter(num_bytes < col("room"))
        .withColumn("filled", cumulative_bytes)
        .filter("filled <= room")
        .collect()
    )
    sample.sort(key=lambda row: row.draw)
    return [bytes(row.text) for row in sample], [row.label for row in sample]
