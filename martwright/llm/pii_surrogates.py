"""Replace PII with keyed surrogates, using only DataFrame operations.

Mentions are deduplicated to entities before surrogates are generated, so even an address found in
a third of all texts is a single row. Each entity's candidate surrogate is derived from a keyed
hash. If it collides with a real value in the corpus or with another entity's surrogate, it is
rejected and the entity is retried. The mapping is therefore one-to-one across the whole corpus.

Only rows that contain PII are materialized and shuffled. All other rows pass straight from the
scan to the output, at the cost of a second regex search.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from martwright.llm.columns import unique_column_name
from martwright.llm.person_names import FAMILY, FEMALE, MALE
from martwright.llm.pii_detection import (
    CASE_INSENSITIVE_KINDS,
    GROUPED_KINDS,
    split_on_mentions,
    find_mentions,
    has_mentions,
)
from martwright.llm.surrogate_values import hmac_sha256, generate_surrogate
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import Scratch, materialize

MAX_ATTEMPTS = 10


def replace_personal_data(
    docs: DataFrame, secret: str, text: str = "text", output: str = "entities"
) -> DataFrame:
    """Replace PII in ``text`` and list the surrogates and their kinds, in order, in ``output``.

    Covers email, street, IP and MAC addresses; phone, card, bank account and social security
    numbers; credentials; private keys; and names with a title or a known given name. Surrogates
    preserve format, case, script and name gender, and have valid check digits. The result is
    deterministic for a given ``secret`` and corpus. The secret appears in query plans, so restrict
    access to the logs.

    Texts without PII, including null and empty ones, are unchanged and get an empty list. All rows
    are kept, including duplicates and those with null ids. Other columns pass through, except that
    an existing ``output`` column is overwritten. Empty input gives empty output.
    """
    key = unique_column_name(docs, "_key")
    edits = unique_column_name(docs, "_edits")
    has_pii = has_mentions(col(text))
    # Materialize to make the generated ids stable. They distinguish even exact duplicate rows.
    with_ids = docs.filter(has_pii).withColumn(key, monotonically_increasing_id())
    pii_docs = materialize(with_ids)
    edits_by_row = _edits(pii_docs.select(key, text).toDF("key", "text"), secret).toDF(
        key, edits
    )

    entities = transform(edits, lambda edit: edit.dropFields("index", "lead", "name"))
    rewritten = (
        pii_docs.join(edits_by_row, key)
        .withColumns({text: _apply_edits(col(text), col(edits)), output: entities})
        .drop(key, edits)
    )
    return docs.filter(~has_pii).withColumn(output, array()).union(rewritten)


def assign_surrogates(entities: DataFrame, secret: str, scratch: Scratch) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that is not a real value.

    On a collision, the entity that sorts first keeps the surrogate. An entity whose value space is
    so full that all `MAX_ATTEMPTS` attempts fail gets a placeholder with its kind and a keyed hash.
    """
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    seed = hmac_sha256(secret, concat_ws(" ", attempt, kind, value))
    candidate = generate_surrogate(kind, value, col("seed"), attempt)

    def add_seed(df: DataFrame, attempt_number: int) -> DataFrame:
        with_attempt = df.withColumn("attempt", lit(attempt_number))
        return scratch.materialize(with_attempt.withColumn("seed", seed))

    pending = add_seed(entities, 0)
    reserved = pending.select(value.alias("surrogate"))
    assigned = []
    while len(assigned) < MAX_ATTEMPTS and not pending.isEmpty():
        unused = pending.withColumn("surrogate", candidate).join(
            reserved, "surrogate", "left_anti"
        )
        deduped = unused.groupBy("surrogate").agg(
            F.min(struct(kind, value)).alias("lowest")
        )
        assigned.append(
            accepted := scratch.materialize(deduped.select("lowest.*", "surrogate"))
        )
        reserved = reserved.union(accepted.select("surrogate"))
        rejected = pending.join(accepted, ["kind", "value"], "left_anti")
        pending = add_seed(rejected, len(assigned))

    fallback = format_string("<%s-%s>", kind, substring("seed", 1, 32))
    return reduce(
        DataFrame.union,
        assigned,
        pending.select(kind, value, fallback.alias("surrogate")),
    )


def _edits(texts: DataFrame, secret: str) -> DataFrame:
    """Return, for each ``key``, the ordered ``edits`` that replace the mentions in its ``text``."""
    with Scratch(texts.sparkSession) as scratch:
        mentions = scratch.materialize(find_mentions(texts))
        surrogates = assign_surrogates(
            mentions.select("kind", "value").distinct(), secret, scratch
        )
        name = when(col("kind").isin(FEMALE, MALE, FAMILY), col("written")).alias(
            "name"
        )
        edit = struct(
            "index", "kind", "lead", name, _format_surrogate().alias("surrogate")
        )
        joined = join_lookup(
            mentions, surrogates, ["kind", "value"], "inner", row_id="key"
        )
        sorted_edits = sort_array(collect_list(edit)).alias("edits")
        return materialize(joined.groupBy("key").agg(sorted_edits))


def _format_surrogate() -> Column:
    """Format a surrogate to match the separators or case of the original mention."""
    kind = col("kind")
    surface_form = col("written")
    surrogate = col("surrogate")
    separators = split(surface_form, "[A-Z0-9]")
    is_grouped = kind.isin(*GROUPED_KINDS) & (length(surrogate) == length("value"))
    is_upper = kind.isin(*CASE_INSENSITIVE_KINDS) & (
        surface_form == upper(surface_form)
    )
    return (
        when(is_grouped, _interleave(separators, split(surrogate, "")))
        .when(is_upper, upper(surrogate))
        .otherwise(surrogate)
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    segments = split_on_mentions(text, array_compact(edits["name"]))
    return _interleave(
        segments, transform(edits, lambda e: concat(e["lead"], e["surrogate"]))
    )


def _interleave(outer: Column, inner: Column) -> Column:
    return array_join(zip_with(outer, inner, lambda a, b: concat_ws("", a, b)), "")
