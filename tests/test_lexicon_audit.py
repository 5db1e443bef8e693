"""Dictionary audits on small made-up dictionary folders."""

from __future__ import annotations

from aspectra.operators.lexicon_audit import lexicon_check, lexicon_overlaps
from aspectra.sources.dictionaries import current_manifest, load_lexicon
from aspectra.sources.taxonomy import Taxonomy

TAXONOMY = Taxonomy.default()


def _lines(spark, files):
    rows = [(path, i + 1, v) for path, values in files.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no int, value string")


def _dictionaries():
    files = {}
    for leaf in TAXONOMY.leaves:
        files[f"dict/{TAXONOMY[leaf.parent].label}/{leaf.label}.txt"] = [leaf.label]
    files["dict/视听/音乐.txt"] = ["\ufeff配乐", "配乐", "", "音效 ", "配乐"]
    files["dict/视听/镜头.txt"] = ["镜头\r", "长镜头\r"]
    files["dict/剧情/剧情.txt"] = ["剧情"]
    files["dict/角色/路人.txt"] = ["路人"]
    del files["dict/角色/反派.txt"]
    return files


def test_lexicon_check_reports_each_file(spark):
    lines = _lines(spark, _dictionaries())
    manifest = current_manifest(spark, TAXONOMY)
    rows = {r.file_path: r for r in lexicon_check(lines, manifest, TAXONOMY).collect()}
    music = rows["dict/视听/音乐.txt"]
    assert (music.status, music.aspect, music.lines, music.blank_lines, music.padded_lines,
            music.repeated_lines, music.has_bom, music.has_cr) == (
        "loaded", "music", 5, 1, 1, 2, True, False)
    camera = rows["dict/视听/镜头.txt"]
    assert (camera.has_cr, camera.has_bom, camera.padded_lines) == (True, False, 0)
    villain = rows["dict/角色/反派.txt"]
    assert (villain.status, villain.aspect, villain.lines, villain.has_bom) == (
        "missing", "villain", 0, False)
    assert rows["dict/剧情/剧情.txt"].status == "parent"
    assert rows["dict/角色/路人.txt"].status == "ignored" and rows["dict/角色/路人.txt"].aspect is None
    assert len(rows) == 21


def test_terms_are_cleaned_but_kept(spark):
    files = _dictionaries()
    files["dict/角色/反派.txt"] = ["反派"]
    lexicon = load_lexicon(_lines(spark, files), current_manifest(spark, TAXONOMY), TAXONOMY)
    music = [r.term for r in lexicon.where("aspect = 'music'").orderBy("line_no").collect()]
    assert music == ["配乐", "配乐", "", "音效 ", "配乐"]
    camera = [r.term for r in lexicon.where("aspect = 'camera'").orderBy("line_no").collect()]
    assert camera == ["镜头", "长镜头"]


def test_overlaps_find_nested_and_shared_terms(spark):
    rows = [("male_lead", 20, "f", 1, "男主"), ("male_lead", 20, "f", 2, "男主角"),
            ("male_lead", 20, "f", 3, "男主"), ("style", 6, "g", 1, "悬念"),
            ("development", 10, "h", 1, "悬念"), ("music", 18, "i", 1, "")]
    lexicon = spark.createDataFrame(rows, "aspect string, aspect_idx int, file_path string, "
                                          "line_no int, term string")
    got = {(r.aspect_a, r.term_a, r.aspect_b, r.term_b, r.kind)
           for r in lexicon_overlaps(lexicon).collect()}
    assert got == {
        ("male_lead", "男主", "male_lead", "男主角", "nested"),
        ("style", "悬念", "development", "悬念", "same_term"),
        ("development", "悬念", "style", "悬念", "same_term"),
    }
