"""Replaying stored tables as streams."""

import pytest

from lanewise.streaming.increments import replay, start


@pytest.mark.parametrize(("n_files", "is_copied"), [(1, True), (12, False)])
def test_replay_copies_table_only_when_it_has_few_files(
    spark, warehouse, tmp_path, monkeypatch, n_files, is_copied
):
    table_path = str(tmp_path / "table")
    copy_path = tmp_path / "copy"
    spark.range(0, 120, numPartitions=n_files).write.parquet(table_path)
    monkeypatch.setattr(
        "lanewise.streaming.increments.job_folder",
        lambda spark, purpose: str(copy_path),
    )
    micro_batches = []

    def collect_micro_batch(df, micro_batch_id):
        micro_batches.append([row.id for row in df.collect()])

    start(
        warehouse,
        "ids",
        replay(spark, table_path, "id bigint", 3),
        collect_micro_batch,
        [],
        every=None,
    ).awaitTermination()
    assert len(micro_batches) == 3
    assert sorted(id for ids in micro_batches for id in ids) == list(range(120))
    assert copy_path.exists() == is_copied
