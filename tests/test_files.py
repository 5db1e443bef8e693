"""The file-level job: landed review files, dictionary files, report folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aspectra.operators.matching import LexiconIndex
from aspectra.plans.focus import FocusInputs, focus_by_band, read_inputs, run_focus_analysis
from aspectra.plans.report import report_lines
from aspectra.sources.dictionaries import LexiconError, current_manifest, load_lexicon, read_dictionary_files
from aspectra.sources.lines import read_landed_files
from aspectra.sources.taxonomy import Taxonomy
from tests.fixtures import LINES, TOTALS, write_dictionaries, write_landed

TAXONOMY = Taxonomy.default()


def _setup(root):
    reviews = os.path.join(root, "landing")
    write_landed(reviews, [v for v, _ in LINES[:12]], name="part-000000000001.txt")
    write_landed(reviews, [v for v, _ in LINES[12:]], day="2016-02-12", name="part-000000000002.txt")
    dictionaries = os.path.join(root, "dictionaries")
    paths = write_dictionaries(dictionaries)
    return reviews, dictionaries, paths


def _totals(df):
    return {(r.band, r.aspect): r.hits for r in df.collect()}


def _expected():
    return {(b, a.key): TOTALS[b].get(a.key, 0) for b in TOTALS for a in TAXONOMY.aspects}


def test_landed_files_read_back_line_by_line(spark, scratch):
    reviews, _, _ = _setup(scratch)
    lines = read_landed_files(spark, reviews)
    rows = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    assert len(rows) == len(LINES)
    assert rows[0] == ("reviews/dt=2016-02-11/part-000000000001.txt", 1, LINES[0][0])
    second = [r for r in rows if r[0].endswith("02.txt")]
    assert [r[2] for r in second] == [v for v, _ in LINES[12:]]


def test_job_end_to_end_with_report(spark, scratch):
    reviews, dictionaries, _ = _setup(scratch)
    report = os.path.join(scratch, "report")
    inputs = FocusInputs(reviews=reviews, dictionaries=dictionaries)
    totals = run_focus_analysis(spark, inputs, report)
    assert _totals(totals) == _expected()
    run_focus_analysis(spark, inputs, report)
    parts = [f for f in os.listdir(report) if f.startswith("part-")]
    assert len(parts) == 2
    lines = []
    for p in sorted(parts):
        with open(os.path.join(report, p), encoding="utf-8") as fh:
            lines.append(fh.read().split("\n")[:-1])
    assert all(len(x) == 75 for x in lines)
    assert lines[0][0] == "high score movie" and lines[0][25] == "middle score movie"
    assert lines[0][50] == "-low score movie" and lines[0][51] == "制作0"
    assert lines[0][1] == "制作    0" and lines[0][27] == "出品公司   0"
    assert lines[0][9] == "剧情    4"


def test_blank_dictionary_line_matches_everything(spark, scratch):
    reviews, dictionaries, paths = _setup(scratch)
    with open(paths["music"], "a", encoding="utf-8") as fh:
        fh.write("\n")
    got = _totals(run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None))
    assert (got["high", "music"], got["middle", "music"], got["low", "music"]) == (4, 5, 2)


def test_empty_dictionary_file_is_missing(spark, scratch):
    reviews, dictionaries, paths = _setup(scratch)
    open(paths["music"], "w").close()
    with pytest.raises(LexiconError, match="音乐"):
        run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None)


def test_bom_and_crlf_change_nothing(spark, scratch):
    reviews, dictionaries, paths = _setup(scratch)
    with open(paths["music"], "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff配乐\r\n")
    with open(paths["director"], "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff导演\r\n")
    got = _totals(run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None))
    assert got == _expected()


def test_parent_and_unknown_dictionaries_are_ignored(spark, scratch):
    reviews, dictionaries, _ = _setup(scratch)
    with open(os.path.join(dictionaries, "dict", "剧情", "剧情.txt"), "w", encoding="utf-8") as fh:
        fh.write("剧情\n")
    with open(os.path.join(dictionaries, "dict", "角色", "路人.txt"), "w", encoding="utf-8") as fh:
        fh.write("好看\n")
    got = _totals(run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None))
    assert got == _expected()


def test_missing_dictionary_names_the_file(spark, scratch):
    reviews, dictionaries, paths = _setup(scratch)
    os.remove(paths["camera"])
    with pytest.raises(LexiconError, match="镜头"):
        run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None)


def test_gbk_dictionary_names_the_file(spark, scratch):
    reviews, dictionaries, paths = _setup(scratch)
    with open(paths["camera"], "wb") as fh:
        fh.write("镜头\n".encode("gbk"))
    with pytest.raises(LexiconError, match="镜头"):
        run_focus_analysis(spark, FocusInputs(reviews, dictionaries), None)


def test_swapped_manifest_swaps_laughs_and_tears(spark, scratch):
    reviews = os.path.join(scratch, "landing")
    write_landed(reviews, ["1,9,t,爆笑"])
    dictionaries = os.path.join(scratch, "dictionaries")
    write_dictionaries(dictionaries)
    lexicon_lines = read_dictionary_files(spark, dictionaries)
    current = current_manifest(spark, TAXONOMY)
    swapped = current.withColumn(
        "file_path",
        F.when(F.col("aspect") == "laughs", F.lit("dict/剧情/泪点.txt"))
        .when(F.col("aspect") == "tears", F.lit("dict/剧情/笑点.txt"))
        .otherwise(F.col("file_path")),
    ).withColumn("manifest", F.lit("legacy"))
    lines = read_landed_files(spark, reviews)
    for manifest, name, laughs, tears in ((current, "current", 1, 0), (swapped, "legacy", 0, 1)):
        index = LexiconIndex.from_frame(load_lexicon(lexicon_lines, manifest, TAXONOMY, name))
        got = _totals(focus_by_band(lines, index, TAXONOMY))
        assert (got["high", "laughs"], got["high", "tears"], got["high", "plot"]) == (laughs, tears, 1)


def test_manifest_naming_a_parent_is_rejected(spark, scratch):
    dictionaries = os.path.join(scratch, "dictionaries")
    write_dictionaries(dictionaries)
    bad = current_manifest(spark, TAXONOMY).unionByName(
        spark.createDataFrame([("current", "plot", "dict/剧情/发展.txt")],
                              "manifest string, aspect string, file_path string"))
    with pytest.raises(LexiconError, match="plot"):
        load_lexicon(read_dictionary_files(spark, dictionaries), bad, TAXONOMY)


def test_report_layouts(spark, scratch):
    reviews, dictionaries, _ = _setup(scratch)
    _, lexicon, taxonomy = read_inputs(spark, FocusInputs(reviews, dictionaries))

    totals = focus_by_band(read_landed_files(spark, reviews), LexiconIndex.from_frame(lexicon), taxonomy)
    console = {r.line_no: r.line for r in report_lines(totals, taxonomy, "console").collect()}
    assert len(console) == 75
    assert console[1].startswith("highScore movies' fouce: ")
    assert console[2] == "制作  :   0"


def test_review_files_of_any_name_are_read(spark, tmp_path):
    # Made-up review lines.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bigdata.csv").write_text("1,9,T16-2-8,好看\n2,3,T16-2-8,难看\n", encoding="utf-8")
    from aspectra.sources.lines import read_landed_files

    for path in (tmp_path / "in", tmp_path / "in" / "bigdata.csv"):
        assert read_landed_files(spark, str(path)).count() == 2
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError, match="none"):
        read_landed_files(spark, str(tmp_path / "none"))
