from pyspark.sql.functions import lit
from pytest import approx

from martwright.llm.fingerprints import (
    NUM_LANES,
    fingerprint_to_hex,
    combine_fingerprints,
    fingerprint,
    likeness,
    subtract_fingerprint,
)
from martwright.llm.jobs import document_fingerprints
from tests.llm.corpora import documents, collect_by_doc_id, get_physical_plan, table


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    groups = [
        [None, "", "\n\r\n"],
        ["a\nb", "a\nb", "b\r\n\r\na\n"],
        ["a\nb\nb", "b\na\nb"],
        ["a\na\nb"],
        ["ab"],
        [make_paragraphs(range(5000)), make_paragraphs(reversed(range(5000)))],
        [make_paragraphs(range(4999))],
    ]
    docs = documents(spark, [text for group in groups for text in group])
    hashed_df = docs.withColumn("hex", fingerprint_to_hex(fingerprint("text")))
    hashes = collect_by_doc_id(hashed_df, "hex")
    assert hashes[0] == "0" * 8 * NUM_LANES
    distinct = list(dict.fromkeys(hashes))
    assert list(map(distinct.index, hashes)) == [
        n for n, group in enumerate(groups) for _ in group
    ]
    assert hashed_df.limit(0).isEmpty()


def test_fingerprints_support_incremental_inserts_and_deletes(spark):
    texts = ("a\nb\nb", "c\nd", "b", "d\nc\nb\na")
    old, added, removed, new = (fingerprint(lit(text)) for text in texts)
    max_int, one = lit([2**31 - 1]), lit([1])
    assert spark.range(1).select(
        subtract_fingerprint(combine_fingerprints(old, added), removed) == new,
        fingerprint_to_hex(combine_fingerprints(max_int, one)),
        subtract_fingerprint(combine_fingerprints(max_int, one), one) == max_int,
    ).first() == (True, "80000000", True)


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    pairs = [
        (n, make_paragraphs(range(40)), make_paragraphs(range(n, n + 40)))
        for n in (0, 10, 20, 40)
    ]
    df = table(
        spark,
        [*pairs, (50, None, ""), (60, None, "a")],
        "doc_id int, a string, b string",
    )
    similarity_df = df.withColumn(
        "likeness", likeness(fingerprint("a"), fingerprint("b"))
    )
    estimates = [approx(fraction, abs=0.2) for fraction in (0.75, 0.5, 0)]
    assert collect_by_doc_id(similarity_df, "likeness") == [1, *estimates, 1, 0]


def test_job_runs_without_python_udfs_or_shuffle(spark, tiny_dir):
    hashed_df = document_fingerprints(spark, tiny_dir)
    assert not any(
        name in get_physical_plan(hashed_df) for name in ("Python", "Arrow", "Exchange")
    )
    texts = collect_by_doc_id(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "text"
    )
    multisets = [tuple(sorted(filter(None, text.split("\n")))) for text in texts]
    hashes = collect_by_doc_id(hashed_df, "fingerprint")
    assert list(map(hashes.index, hashes)) == list(map(multisets.index, multisets))
