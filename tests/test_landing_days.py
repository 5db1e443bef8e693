"""Every landed line counts under its landing day, and an ingest without lines gives no rows."""

from __future__ import annotations

import os

from aspectra.operators.matching import LexiconIndex
from aspectra.plans.ingest import ingest_lines, read_quarantine
from aspectra.sources.taxonomy import Taxonomy
from aspectra.streaming.jobs import StreamOptions, landing_day_focus_stream
from tests.fixtures import LINES, line_frame, write_landed

TAXONOMY = Taxonomy.default()


def test_files_around_midnight_and_old_files_count_once(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    index = LexiconIndex.from_terms({"music": ["配乐"]}, TAXONOMY)
    opts = StreamOptions(landing=landing, checkpoint=os.path.join(scratch, "ck"), max_files_per_trigger=1)
    midnight = 20_000 * 86_400

    def land(day, name, stamp, lines):  # made-up review lines
        os.utime(write_landed(landing, lines, day=day, name=name), (stamp, stamp))

    land("2016-03-02", "a.txt", midnight - 60, ["1,9,t,配乐", "2,9,t,配乐"])
    land("2016-03-02", "b.txt", midnight + 60, ["3,9,t,配乐"])
    landing_day_focus_stream(spark, opts, index, TAXONOMY, table).awaitTermination()
    land("2016-02-01", "c.txt", midnight - 30 * 86_400, ["4,9,t,配乐"])
    landing_day_focus_stream(spark, opts, index, TAXONOMY, table).awaitTermination()
    rows = spark.read.parquet(table).where("aspect = 'music' AND band = 'high'").collect()
    assert sorted((str(r.landing_day), r.reviews, r.hits) for r in rows) == [
        ("2016-02-01", 1, 1), ("2016-03-02", 3, 3)]


def test_ingest_with_and_without_lines(spark, scratch):
    empty, full = os.path.join(scratch, "empty"), os.path.join(scratch, "full")
    assert ingest_lines(line_frame(spark, []), empty).collect() == []
    assert read_quarantine(spark, empty).collect() == []
    valid = ingest_lines(line_frame(spark, [line for line, _ in LINES]), full)
    assert valid.count() == sum(outcome in ("high", "middle", "low") for _, outcome in LINES)
    assert valid.count() + read_quarantine(spark, full).count() == len(LINES)
