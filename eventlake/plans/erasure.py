"""Erase specified users' messages from the raw archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    octet_length,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from eventlake.functions.strict_json import (
    evaluate_once,
    last_member,
    string_value,
    with_strictly_parsed_json,
    trim_to_parser_limits,
)
from eventlake.operators.joins import broadcast_if_small
from eventlake.session import Scratch
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.purge import purge


def erase_users(archive: FileTable, users: DataFrame) -> DataFrame:
    """Delete the messages of everyone in the ``user`` column by rewriting the affected files.

    A JSON object matches if its ``data.user`` string equals the user name. Both keys are matched
    ignoring ASCII case, using the last occurrence of a duplicate key. Any other body matches if it
    contains the user name as a substring.

    Then purges all of the archive's replaced files and returns the ``purge`` report. Erasure is
    incomplete until any reported files not marked ``deleted`` have been removed.
    """
    change = Change(archive.spark, archive.path)
    names = broadcast_if_small(users.select("user").filter("user != ''").distinct())
    with Scratch(archive.spark) as scratch:
        matches = scratch.write(
            _find_user_bodies(archive.read_with_file(), names).distinct()
        )
        if not matches.isEmpty():
            affected_files = matches.select("file").distinct()
            digests = broadcast_if_small(matches.select("digest").distinct())
            rows = archive.read_files(affected_files).withColumn("digest", _digest())
            archive.add(
                change, archive.clustered(rows.join(digests, "digest", "left_anti"))
            )
            archive.retire(change, affected_files)
            change.commit()
    return purge(archive.spark, archive.path)


def _find_user_bodies(messages: DataFrame, names: DataFrame) -> DataFrame:
    """Return the ``file`` and ``digest`` of each message body that matches a user.

    A JSON object's join key is its user. Any other body is exploded into all substrings with the
    same length as a user name, so the cost does not depend on the number of users.
    """
    lengths = lit(names.agg(collect_set(octet_length("user"))).first()[0]).cast(
        "array<int>"
    )
    content, text = col("content"), col("text")

    def substrings(length: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(content) - length + 1, lit(1)))
        return transform(starts, lambda start: substring(content, start, length))

    # Variants do not preserve key order, so parse ``data`` a second time as text.
    data = last_member(map_entries("members"), "data", any_case=True)
    text_entries = map_entries(from_json(text, "map<string,string>"))
    data_text = last_member(text_entries, "data", any_case=True)
    attributes = map_entries(from_json(data_text, "map<string,variant>"))
    user = when(
        string_value(data).isNull(), last_member(attributes, "user", any_case=True)
    )
    join_keys = when(
        isnull("members"), flatten(transform(lengths, substrings))
    ).otherwise(array(string_value(col("sender")).cast("binary")))
    trimmed = messages.withColumn(
        "text", evaluate_once(trim_to_parser_limits(col("body")))
    )
    return (
        with_strictly_parsed_json(trimmed, text, "members", "map<string,variant>")
        .withColumn("sender", evaluate_once(when(isnotnull("members"), user)))
        .withColumn("content", evaluate_once(col("body").cast("binary")))
        .withColumn("digest", _digest())
        .select("file", "digest", explode(join_keys).alias("offered"))
        .join(names, col("offered") == col("user").cast("binary"), "left_semi")
        .drop("offered")
    )


def _digest() -> Column:
    return unhex(sha2("body", 256))
