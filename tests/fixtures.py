"""Small hand-written inputs with known outcomes.

The review lines cover every parsing rule and band edge; the lexicon has
nested terms, a term in two leaves and a repeated term.  The comments are
made up for the tests.
"""

from __future__ import annotations

# (line, expected outcome): a band, or the reason the line is rejected.
LINES = [
    ("19749268897,8,T16-2-11,我很喜欢啊！男主角好帅好帅，剧情跌宕起伏，充满悬念，好看！", "high"),
    ("2,7,t,导演不错", "middle"),
    ("2,7,t,导演不错", "middle"),
    ("4,4,t,配乐配乐配乐", "middle"),
    ("5,3,t,结局烂尾", "low"),
    ("6,0,t,反派和配角", "low"),
    ("7,99,t,特效", "high"),
    ("8,08,t,爆笑,,,", "high"),
    (",10,,感人", "high"),
    ("10,5,t, ", "middle"),
    ("11,9,t,好看,导演好", "bad_arity"),
    ('12,9,t,"好看,导演好"', "bad_arity"),
    ("13,9,t,", "bad_arity"),
    ("14:9:t:导演", "bad_arity"),
    ("", "bad_arity"),
    ("16,,t,导演", "bad_score"),
    ("17,100,t,导演", "bad_score"),
    ("18,8.5,t,导演", "bad_score"),
    ("19,-1,t,导演", "bad_score"),
    ("20, 8,t,导演", "bad_score"),
    ("21,８,t,导演", "bad_score"),
    ("id,score,time,comment", "bad_score"),
]

LEXICON = {
    "company": ["出品"], "location": ["取景"], "director": ["导演"], "screenwriter": ["编剧"],
    "style": ["悬念"], "subject": ["科幻"],
    "opening": ["开头"], "development": ["跌宕起伏", "悬念"], "ending": ["结局", "烂尾"],
    "laughs": ["爆笑"], "tears": ["感人"],
    "action": ["打斗"], "visuals": ["特效", "特效"], "camera": ["镜头"], "music": ["配乐"],
    "male_lead": ["男主", "男主角", "好帅"], "female_lead": ["女主"],
    "villain": ["反派"], "supporting": ["配角"],
}

# Non-zero totals of LINES with LEXICON; every other cell is 0.
TOTALS = {
    "high": {"theme": 1, "style": 1, "plot": 4, "development": 2, "laughs": 1, "tears": 1,
             "audiovisual": 2, "visuals": 2, "characters": 3, "male_lead": 3},
    "middle": {"production": 2, "director": 2, "audiovisual": 1, "music": 1},
    "low": {"plot": 2, "ending": 2, "characters": 2, "villain": 1, "supporting": 1},
}


def line_frame(spark, values, file_name="reviews/dt=2016-02-11/part-000000000001.txt"):
    """A line frame holding ``values`` as consecutive lines of one file."""
    import datetime as dt

    rows = [(file_name, dt.datetime(2016, 2, 11, 12), i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "file_name string, landed_at timestamp_ntz, line_no bigint, value string")


def write_dictionaries(root, lexicon=LEXICON, taxonomy=None, folder="dict"):
    """Write ``lexicon`` as dict/<parent label>/<leaf label>.txt files under ``root``."""
    import os

    from aspectra.sources.taxonomy import Taxonomy

    taxonomy = taxonomy or Taxonomy.default()
    paths = {}
    for aspect, terms in lexicon.items():
        leaf = taxonomy[aspect]
        folder_path = os.path.join(root, folder, taxonomy[leaf.parent].label)
        os.makedirs(folder_path, exist_ok=True)
        path = os.path.join(folder_path, f"{leaf.label}.txt")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(t + "\n" for t in terms))
        paths[aspect] = path
    return paths


def write_landed(root, values, day="2016-02-11", name="part-000000000001.txt"):
    """Land ``values`` as one review file under root/reviews/dt=<day>/."""
    import os

    folder = os.path.join(root, "reviews", f"dt={day}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + "\n" for v in values))
    return path
