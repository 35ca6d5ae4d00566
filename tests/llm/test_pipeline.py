"""End-to-end pipeline tests on a corpus seeded with known cases. All insults and addresses are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm.rows import read_table
from lanewise.operators.lineage import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_packing import read_tokenizer_definition, unpack_token_ids
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_texts


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = make_df(spark, rows, "doc_id long, text string, source string")
    with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    examples = make_labelled_texts(17, 300)
    longest_text = max((text for text, toxic in examples if not toxic), key=len)
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 5 % 3])
        for doc_id, (text, _) in enumerate(examples)
    ]
    rows += [
        (300, longest_text),
        (301, f"{longest_text} more"),
        *[(302, "mail jo [at] example.org")] * 2,
        (303, None),
        (304, ""),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = collect_sorted(docs_df, "doc_id", "text", "n_chars")

    non_toxic_ids = [doc_id for doc_id, (_, toxic) in enumerate(examples) if not toxic]
    assert [row[0] for row in stage_outputs["toxicity"]] == [
        *non_toxic_ids,
        300,
        301,
        302,
        302,
        303,
        304,
    ]
    assert [row[0] for row in stage_outputs["near_duplicates"]] == [
        *non_toxic_ids,
        302,
        303,
        304,
    ]
    assert set(stage_outputs["personal_data"]) - set(
        stage_outputs["near_duplicates"]
    ) == {(302, "mail <EMAIL>", 12)}
    assert (
        set(stage_outputs["mixing"]) < set(stage_outputs["personal_data"])
        and max(Counter(stage_outputs["mixing"]).values()) == 2
    )

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    decoded = [
        (doc_id, tokenizer.decode(unpack_token_ids(ids)[:-1]))
        for doc_id, ids in collect_sorted(pieces_df, "doc_id", "ids")
    ]
    assert decoded == [row[:2] for row in stage_outputs["mixing"]]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, None, None)]], ids=["no rows", "nulls"]
)
def test_empty_or_null_corpus_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).isEmpty()
