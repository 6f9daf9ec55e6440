"""Mine log templates from error messages and stack frames.

Text is tokenized into words, single spaces and single symbols. Words containing a digit are masked
as wildcards up front. Any other word becomes a wildcard when enough texts differ only at that
position, or when an otherwise identical text already has a wildcard there. Merging templates can
expose further wildcards, so this step repeats until convergence.

To avoid pairwise comparisons, words are counted by a hash of their context (the rest of the text),
which makes the work linear in the number of distinct texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    some,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from eventlake.functions.events import get_attribute, is_error
from eventlake.functions.strict_json import evaluate_once
from eventlake.functions.text import null_if_empty
from eventlake.operators.joins import join_lookup
from eventlake.session import Scratch, materialize

WILDCARD = "<*>"

_WORD_CHAR = r"[\p{L}\p{M}\p{N}_]"
# Internal wildcard placeholder. Words with digits are masked, so it cannot collide with a literal.
_WILDCARD_TOKEN = "0"


def learn_templates(shapes: DataFrame, min_variants: int = 4) -> DataFrame:
    """Add ``template`` to a DataFrame with one row per ``shape``, as produced by ``shape_of``."""
    with Scratch(shapes.sparkSession) as scratch:
        templates = scratch.write(shapes.withColumn("template", col("shape")))
        while True:
            generalized = scratch.write(
                _generalize_templates(
                    templates.select("template").distinct(), min_variants
                )
            )
            if generalized.isEmpty():
                return materialize(templates)
            templates = scratch.write(
                templates.join(generalized, "template", "left").select(
                    *shapes.columns, coalesce("wider", "template").alias("template")
                )
            )


def assign_templates(events: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return each error event with its message template and stack trace template.

    ``slot_values`` is a JSON array of the message tokens matched by the template's wildcards.
    ``stack_template`` has one line per distinct frame template in the stack, in order of first
    appearance. Errors without a message get an empty template.
    """
    errors = (
        events.filter(is_error())
        .select(
            "application", "timestamp", get_attribute("message"), get_attribute("stack")
        )
        .fillna({"stack": ""})
        .withColumn("shape", shape_of(col("message")))
        .withColumn("stack_id", unhex(sha2("stack", 256)))
    )
    error_counts = materialize(errors.groupBy("shape", "stack_id", "stack").count())
    frames = materialize(_distinct_frame_shapes(error_counts))
    all_shapes = error_counts.select("shape", "count").union(
        frames.select("shape", lit(1)).dropna()
    )
    shape_counts = all_shapes.groupBy("shape").agg(F.sum("count").alias("uses"))
    templates = learn_templates(shape_counts, min_variants)

    # Collects one list per stack, so its size is bounded by the length of a single attribute.
    frame_templates = sort_array(collect_list(struct("position", "template")))[
        "template"
    ]
    stack_template = _format_template(array_join(array_distinct(frame_templates), "\n"))
    stacks = (
        join_lookup(frames, templates, ["shape"], "uses", "left")
        .groupBy("stack_id", "errors")
        .agg(null_if_empty(stack_template).alias("stack_template"))
    )
    wildcard_values = zip_with(
        _tokenize(col("template")),
        _tokenize(_normalize_whitespace(col("message"))),
        lambda template_token, token: when(template_token == _WILDCARD_TOKEN, token),
    )
    templated_errors = join_lookup(errors.drop("stack"), templates, ["shape"], "uses")
    return join_lookup(templated_errors, stacks, ["stack_id"], "errors").select(
        "application",
        "timestamp",
        "message",
        substring(sha2("template", 256), 1, 16).alias("template_id"),
        _format_template(col("template")).alias("template"),
        to_json(array_compact(wildcard_values)).alias("slot_values"),
        "stack_template",
    )


def shape_of(text: Column) -> Column:
    """Normalize whitespace in ``text`` and replace each word containing a digit with a wildcard."""
    word_with_digit = rf"(?<!{_WORD_CHAR})(?={_WORD_CHAR}*\p{{N}}){_WORD_CHAR}++"
    return regexp_replace(_normalize_whitespace(text), word_with_digit, _WILDCARD_TOKEN)


def _distinct_frame_shapes(error_counts: DataFrame) -> DataFrame:
    """Return the distinct frame shapes of each distinct stack, numbered in order of appearance."""
    shapes = array_remove(
        array_distinct(transform(split("stack", r"\R"), shape_of)), ""
    )
    return (
        error_counts.groupBy("stack_id", "stack")
        .agg(F.sum("count").alias("errors"))
        .select(
            "stack_id", "errors", posexplode_outer(shapes).alias("position", "shape")
        )
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return templates that have a variable word, replacing it with a wildcard in ``wider``."""
    tokens = col("tokens")

    def is_literal_word(token: Column) -> Column:
        return token.rlike(_WORD_CHAR) & (token != _WILDCARD_TOKEN)

    token_hashes = transform(tokens, lambda token, position: xxhash64(position, token))
    text_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokenized = (
        templates.withColumn("tokens", evaluate_once(_tokenize(col("template"))))
        .withColumn(
            "fixed_words", evaluate_once(size(F.filter(tokens, is_literal_word)))
        )
        .withColumn("text", evaluate_once(text_hash))
    )
    words = (
        tokenized.select(
            "text", "fixed_words", posexplode(tokens).alias("position", "word")
        )
        .filter(col("word").rlike(_WORD_CHAR))
        .withColumn("context", col("text").bitwiseXOR(xxhash64("position", "word")))
    )
    variable_contexts = (
        words.groupBy("context")
        .agg(
            count("*").alias("count"),
            some(col("word") == _WILDCARD_TOKEN).alias("has_slot"),
        )
        .filter((col("count") >= min_variants) | (col("has_slot") & (col("count") > 1)))
    )
    # Replace only each template's most variable word per iteration, and keep at least one literal.
    wildcard_positions = (
        words.filter(is_literal_word(col("word")) & (col("fixed_words") > 1))
        .join(variable_contexts, "context")
        .groupBy("text")
        .agg(max_by("position", struct("count", "position")).alias("slot"))
    )
    generalized_tokens = transform(
        tokens,
        lambda token, position: when(
            position == col("slot"), _WILDCARD_TOKEN
        ).otherwise(token),
    )
    return tokenized.join(wildcard_positions, "text").select(
        "template", array_join(generalized_tokens, "").alias("wider")
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(coalesce(text, lit("")), r"(?U)\s+", " "))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s){_WORD_CHAR}++|."), 0)


def _format_template(template: Column) -> Column:
    return replace(template, lit(_WILDCARD_TOKEN), lit(WILDCARD))
