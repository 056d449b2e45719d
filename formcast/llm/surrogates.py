"""Pseudonymization of PII and secrets with realistic surrogates, using only DataFrame functions.

Surrogates are generated per distinct entity, not per mention. An entity therefore maps to the same
surrogate across all documents, formats and occurrences, and no two entities share a surrogate.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from formcast.llm import entities
from formcast.llm.shards import materialize

# Add a character each time this many attempts collide: uniqueness takes priority over format.
_DRAWS_PER_LENGTH = 8


def with_surrogates(
    docs: DataFrame, key: str, output_col: str = "replaced"
) -> DataFrame:
    """Replace entities in `text`, listing each mention's `kind` and `surrogate` in `output_col`.

    Replaces the types in `entities.ENTITY_TYPES`, and names that follow a title or a known given
    name; the words of such a name are replaced throughout the document. The result depends only on
    the entities in the table and on `key`. Note that `key` appears in query plans and therefore in
    Spark's logs.

    Texts without entities are unchanged and null texts stay null. Ids are not used, so rows with
    null or duplicate ids are preserved. Other columns pass through, except that an existing
    `output_col` is overwritten. Empty input gives empty output.
    """
    docs, text = docs.drop(output_col), col("text")
    has_entity = coalesce(
        text.rlike(entities.STRUCTURED_PATTERN) | text.rlike(entities.PERSON_PATTERN),
        lit(False),
    )
    matched_docs = docs.filter(has_entity).select(
        struct("*").alias("doc"), entities.entity_pattern(text).alias("pattern")
    )
    matched_docs = matched_docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc").withField("text", lit("")).alias("doc"),
        split("doc.text", col("pattern")).alias("between"),
        regexp_extract_all("doc.text", "pattern", 0).alias("mentions"),
    )
    matched_docs = materialize(matched_docs)
    mentions = materialize(
        _parse_mentions(
            matched_docs.select("row", posexplode("mentions").alias("place", "mention"))
        )
    )
    surrogate_lookup = assign_surrogates(
        mentions.select("kind", "identity").distinct(), key
    )

    formatted_surrogate = entities.format_surrogate(
        col("kind"), col("value"), col("surrogate")
    ).alias("surrogate")
    sorted_changes = array_sort(
        collect_list(struct("place", "lead", "kind", formatted_surrogate))
    ).alias("changes")
    changes = (
        mentions.join(surrogate_lookup, ["kind", "identity"])
        .groupBy("row")
        .agg(sorted_changes)
    )
    segments = zip_with(
        "between",
        "changes",
        lambda segment, change: concat_ws("", segment, change.lead, change.surrogate),
    )
    report = transform("changes", lambda change: change.dropFields("place", "lead"))
    rewritten = (
        col("doc")
        .withField("text", array_join(segments, ""))
        .withField(f"`{output_col}`", report)
    )
    pseudonymized_docs = matched_docs.join(changes, "row").select(
        inline(array(rewritten))
    )
    # Re-running the regexes on documents without entities is cheaper than materializing or shuffling them.
    return (
        docs.filter(~has_entity)
        .withColumn(
            output_col, array().cast(pseudonymized_docs.schema[output_col].dataType)
        )
        .union(pseudonymized_docs)
    )


def assign_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (`kind`, `identity`) a `surrogate` that is unique within its kind.

    Candidates that collide with an original value are also rejected and retried. The exception is
    given names, which come from a fixed list and may replace one another.
    """
    kind = col("kind")
    identity = col("identity")
    secret = lit(key)
    pending = originals = materialize(originals)
    reserved_dfs = [
        originals.filter(kind != "given_name").select(
            "kind", identity.alias("surrogate")
        )
    ]
    assigned_dfs = []
    for attempt in count():
        candidates = pending.select(
            "kind",
            "identity",
            entities.keyed_hash(secret, kind, identity, lit(attempt)).alias("seed"),
        )
        surrogate = entities.generate_surrogate(kind, identity, secret, col("seed"))
        candidates = materialize(
            candidates.withColumn(
                "surrogate",
                concat(surrogate, _surrogate_suffix(attempt // _DRAWS_PER_LENGTH)),
            )
        )
        reserved = reduce(DataFrame.union, reserved_dfs).withColumn(
            "refused", lit(True)
        )
        is_first = (
            row_number().over(Window.partitionBy("kind", "surrogate").orderBy("seed"))
            == 1
        )
        checked = candidates.join(reserved, ["kind", "surrogate"], "left")
        checked = materialize(
            checked.select(
                "kind",
                "identity",
                "surrogate",
                (is_first & isnull("refused")).alias("won"),
            )
        )
        assigned_dfs.append(checked.filter("won").drop("won"))
        reserved_dfs.append(assigned_dfs[-1].drop("identity"))
        pending = checked.filter("NOT won")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each mention into its `kind`, context prefix (`lead`), `value` and normalized `identity`."""
    kind, mention = col("kind"), col("mention")
    return (
        mentions.withColumn("kind", entities.classify_mention(mention))
        .withColumn("lead", entities.extract_context_prefix(kind, mention))
        .withColumn("value", substr(mention, F.length("lead") + 1))
        .withColumn("identity", entities.normalize_entity(kind, col("value")))
        .drop("mention")
    )


def _surrogate_suffix(length: int) -> Column:
    digits = translate(left("seed", lit(length)), "abcdef", "012345")
    letters = translate(digits, "0123456789", "aeioulmnrs")
    return when(col("kind").isin("email", "surname"), letters).otherwise(digits)
