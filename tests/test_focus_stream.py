"""Band totals kept current by a stream, whatever the plan that writes them."""

from __future__ import annotations

import os

from aspectra.operators.matching import LexiconIndex
from aspectra.plans.incremental import current_totals
from aspectra.sources.taxonomy import Taxonomy
from aspectra.streaming import jobs
from aspectra.streaming.jobs import StreamOptions, file_summary_stream, focus_stream, read_batches
from tests.fixtures import write_landed

TAXONOMY = Taxonomy.default()


def test_all_state_is_kept_without_broadcasts_and_on_a_replay(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "ck"))
    index = LexiconIndex.from_terms({"music": ["配乐"]}, TAXONOMY)
    opts = StreamOptions(landing=landing, checkpoint=checkpoint)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large batches
    try:
        # Made-up review lines.
        write_landed(landing, ["1,9,t,配乐", "2,1,t,配乐"], day="2016-03-01", name="a.txt")
        focus_stream(spark, opts, index, TAXONOMY, table).awaitTermination()
        for name in ("0", ".0.crc"):  # as if the job had stopped before Spark noted the end of the batch
            os.remove(os.path.join(checkpoint, "commits", name))
        write_landed(landing, ["3,9,t,配乐", "4,5,t,配乐"], day="2016-03-02", name="b.txt")
        focus_stream(spark, opts, index, TAXONOMY, table).awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    totals = current_totals(spark, table).where("aspect = 'music'").collect()
    assert {r.band: r.hits for r in totals} == {"high": 2, "middle": 1, "low": 1}


def test_totals_are_kept_in_few_partitions(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "ck"))
    index = LexiconIndex.from_terms({"music": ["配乐"]}, TAXONOMY)
    write_landed(landing, ["1,9,t,配乐"], day="2016-03-01", name="a.txt")  # a made-up review
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        focus_stream(spark, StreamOptions(landing=landing, checkpoint=checkpoint), index, TAXONOMY, table).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    parts = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert 0 < len(parts) <= 8


def test_files_are_summed_up_without_a_copy_of_their_lines(spark, scratch, monkeypatch):
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "ck"))
    write_landed(landing, ["1,9,16/2/1,配乐", "2,1", "3,x,t,配乐"], day="2016-03-01", name="a.txt")  # made-up lines
    monkeypatch.setattr(jobs, "number_lines", None)
    file_summary_stream(spark, StreamOptions(landing=landing, checkpoint=checkpoint), table).awaitTermination()
    row, = read_batches(spark, table).collect()
    assert (row.lines, row.valid, row.bad_arity, row.bad_score, row.late) == (3, 1, 1, 1, 1)
