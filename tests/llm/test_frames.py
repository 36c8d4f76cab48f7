from __future__ import annotations

from starmart import session
from starmart.llm.frames import map_groups, read_corpus


def test_shuffle_and_map_groups_partitions_scale_with_corpus_size(
    spark, test_data, monkeypatch
):
    path = test_data / "sf0.001" / "documents.parquet"
    monkeypatch.setattr(
        session, "_INPUT_BYTES_PER_PARTITION", path.stat().st_size // 50
    )
    docs = read_corpus(spark.newSession(), str(path))
    assert session.get_shuffle_partitions(docs.sparkSession) == 50
    assert (
        map_groups(
            lambda group: [[len(group)]], "rows long", ["doc_id"], docs
        ).rdd.getNumPartitions()
        == 50
    )
