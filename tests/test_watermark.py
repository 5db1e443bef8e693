"""Per-review-day streaming totals close days after the lateness allowance."""

from __future__ import annotations

import os

from aspectra.operators.matching import LexiconIndex
from aspectra.sources.taxonomy import Taxonomy
from aspectra.streaming.jobs import StreamOptions, read_review_days, review_day_focus_stream
from tests.fixtures import write_landed

TAXONOMY = Taxonomy.default()


def _land(root, day, values, n):
    path = write_landed(root, values, day=day, name=f"part-{n:012d}.txt")
    stamp = 1_000_000 + n * 86_400
    os.utime(path, (stamp, stamp))


def test_days_close_and_late_lines_drop(spark, scratch):
    landing = os.path.join(scratch, "landing")
    index = LexiconIndex.from_terms({"music": ["配乐"]}, TAXONOMY)
    # Made-up review lines: review days 2016-03-01..03-10, one line written on
    # 03-01 arriving after the 03-10 file (more than 3 days late).
    days = [f"2016-03-{d:02d}" for d in range(1, 11)]
    for n, day in enumerate(days):
        _land(landing, day, [f"1,9,T16-3-{int(day[-2:])},配乐", f"2,1,T16-3-{int(day[-2:])},配乐配乐"], n)
    _land(landing, "2016-03-02", ["4,9,T99-1-1,配乐"], 1000)  # dated after it landed
    _land(landing, "2016-03-11", ["3,9,T16-3-1,配乐"], len(days))
    opts = StreamOptions(landing=landing, checkpoint=os.path.join(scratch, "ck"),
                         max_files_per_trigger=1, max_file_age="3650d")
    table = os.path.join(scratch, "out")
    review_day_focus_stream(spark, opts, index, TAXONOMY, table, lateness="3 days").awaitTermination()
    rows = read_review_days(spark, table).where("aspect = 'music'").collect()
    got = {(str(r.review_day), r.band): (r.reviews, r.hits) for r in rows}
    assert {str(r.review_day) for r in rows if not r.open} == set(days[:7])
    assert {str(r.review_day) for r in rows if r.open} == set(days[7:])
    for day in days:  # the late line of the first day isn't counted
        assert got[day, "high"] == (1, 1) and got[day, "low"] == (1, 1)
