"""Small test corpora. All words, including the insults, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe da".split(),
    "bb": "sch ung ei ber keit ö zu pf ach ü".split(),
    "cc": "é eau oi que ment ç tre aux ê ill".split(),
    "dd": "ка ло ми не су та ри во пе да".split(),
}
INSULTS = ("blorthig", "snurfwick", "gruxbald")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "A b",
    "ÉÉ éé İ ſ K",
    "\0a\0",
    "日本語 😀 z",
    "1 .",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key _key _fact _result _score _place _rest data start stop spans size count label words"
    " fingerprint component_id score n_tokens copies offset hash items a.b"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words, grouped into sentences and lines."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0])
    return "".join(parts).capitalize().rstrip()


def texts(
    spark: SparkSession, rows: list[tuple], *, add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, adding ``CONFLICTING_COLUMNS`` by default."""
    documents = make_df(spark, "doc_id bigint, text string", rows)
    return documents.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if add_conflicting_columns}
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet; those that are not given are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def reference_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component, by naive set merging."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
