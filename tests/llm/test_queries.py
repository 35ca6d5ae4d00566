"""Tests for the built-in corpus jobs on the sample tables."""

import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from lanewise.llm import packing, queries, statements
from lanewise.llm.rows import read_table
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.jaccard_join, statements.JACCARD_COMPONENTS_SQL),
        (queries.substring_dedup, statements.UNREPEATED_WORDS_SQL),
        (queries.exact_search, statements.BEST_MATCHES_SQL),
    ],
    ids=["jaccard_join", "substring_dedup", "exact_search"],
)
def test_job_equals_sql(spark, sample_dir, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_same_rows(job(spark, sample_dir), connection.sql(sql).to_arrow_table())


def test_jaccard_join_reports_near_duplicate_link_counts(spark, tmp_path):
    # Only consecutive texts are similar enough to be linked, so they form a chain.
    chain = [
        " ".join(f"w{n}" for n in range(start, start + 100)) for start in (0, 8, 16)
    ]
    documents(spark, [*chain, "unrelated"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        queries.jaccard_join(spark, str(tmp_path)), "doc_id", "component_id", "n_links"
    ) == [
        (0, 0, 1),
        (1, 0, 2),
        (2, 0, 1),
        (3, 3, 0),
    ]


def test_source_mixing_meets_per_source_targets(spark, sample_dir):
    mix_df = queries.source_mixing(spark, sample_dir)
    source_totals = collect_sorted(
        mix_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert sum(target for _, _, target, _ in source_totals) == pytest.approx(
        1.5 * sum(row[1] for row in source_totals)
    )
    assert all(
        sampled == int(target) <= 2 * size for _, size, target, sampled in source_totals
    )
    assert mix_df.filter("taken > 2 * size").isEmpty()


def test_sequences_have_little_padding(spark, sample_dir):
    pieces_df = queries.sequence_packing(spark, sample_dir)
    assert (
        pieces_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.995
    )


def test_checksums_are_computed_from_packed_token_ids(spark, sample_dir, monkeypatch):
    original_place_pieces = packing.place_pieces
    monkeypatch.setattr(
        packing,
        "place_pieces",
        lambda *args: original_place_pieces(*args).withColumn("ids", F.lit(b"")),
    )
    assert collect_sorted(
        queries.sequence_packing(spark, sample_dir).select("ids_crc32").distinct()
    ) == [(0,)]


def test_html_extraction_returns_article_text(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted(read_table(spark, sample_dir, "pages"), "page_id", "html")
    assert collect_sorted(
        queries.html_extraction(spark, sample_dir), "page_id", "text", "n_chars"
    ) == [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]


def test_personal_data_reports_counts_and_span_hashes(spark, sample_dir):
    pii_df = queries.personal_data(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert pii_df.filter("n_email <> regexp_count(text, '@mail')").isEmpty()
    unobfuscated_df = pii_df.filter(
        "n_email + n_ip + n_card + n_phone = regexp_count(spans, '[a-z]+')"
    )
    assert unobfuscated_df.filter("n_email > 0").count() > 5
    assert unobfuscated_df.filter("sha2(spans, 256) <> base_sha256").isEmpty()


def test_toxicity_f1_exceeds_threshold_on_held_out_data(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    metrics_df = scored_df.filter("held_out").selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic) AS f1"
    )
    assert metrics_df.first().f1 > 0.8
