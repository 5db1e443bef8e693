"""The aspect taxonomy: which aspects exist, their order and hierarchy.

A taxonomy is tiny (24 rows by default) and is needed by every task to lay
out the per-review vector, so it lives on the driver as a :class:`Taxonomy`
and is shipped inside expressions and closures.  Loading it from a table
collects at most :data:`MAX_ASPECTS` rows and fails beyond that.

An aspect with children is a *parent*: its hits are always the sum of its
children's hits and it never has a dictionary of its own.  An aspect without
children is a *leaf* and is scored from its dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAX_ASPECTS = 10_000

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("aspect_idx", T.IntegerType(), False),
        T.StructField("aspect", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("parent", T.StringType(), True),
    ]
)

# The default film-review taxonomy: (aspect_idx, aspect key, Chinese label,
# parent key).  The labels and their order are the ones the report prints and
# the dictionary files are named after.
DEFAULT_ASPECTS = (
    (0, "production", "制作", None),
    (1, "company", "出品公司", "production"),
    (2, "location", "选景", "production"),
    (3, "director", "导演", "production"),
    (4, "screenwriter", "编剧", "production"),
    (5, "theme", "主题", None),
    (6, "style", "风格", "theme"),
    (7, "subject", "题材内容", "theme"),
    (8, "plot", "剧情", None),
    (9, "opening", "开头", "plot"),
    (10, "development", "发展", "plot"),
    (11, "ending", "结局", "plot"),
    (12, "laughs", "笑点", "plot"),
    (13, "tears", "泪点", "plot"),
    (14, "audiovisual", "视听", None),
    (15, "action", "动作", "audiovisual"),
    (16, "visuals", "画面", "audiovisual"),
    (17, "camera", "镜头", "audiovisual"),
    (18, "music", "音乐", "audiovisual"),
    (19, "characters", "角色", None),
    (20, "male_lead", "男主角", "characters"),
    (21, "female_lead", "女主角", "characters"),
    (22, "villain", "反派", "characters"),
    (23, "supporting", "配角", "characters"),
)


@dataclass(frozen=True)
class Aspect:
    idx: int
    key: str
    label: str
    parent: str | None


class Taxonomy:
    """An ordered, validated aspect hierarchy held on the driver."""

    def __init__(self, aspects):
        items = sorted((Aspect(int(i), str(k), str(lbl), p) for i, k, lbl, p in aspects),
                       key=lambda a: a.idx)
        if not items:
            raise ValueError("the taxonomy has no aspects")
        if [a.idx for a in items] != list(range(len(items))):
            raise ValueError("aspect_idx must number the aspects 0..n-1 without gaps")
        keys = [a.key for a in items]
        if len(set(keys)) != len(keys):
            raise ValueError("aspect keys must be unique")
        known = set(keys)
        for a in items:
            if a.parent is not None and a.parent not in known:
                raise ValueError(f"aspect {a.key!r} names unknown parent {a.parent!r}")
        self.aspects: tuple[Aspect, ...] = tuple(items)
        self._by_key = {a.key: a for a in items}
        self._children: dict[str, list[str]] = {k: [] for k in keys}
        for a in items:
            if a.parent is not None:
                self._children[a.parent].append(a.key)
        for a in items:  # reject cycles
            seen, cur = set(), a
            while cur.parent is not None:
                if cur.key in seen:
                    raise ValueError(f"the taxonomy has a cycle through {a.key!r}")
                seen.add(cur.key)
                cur = self._by_key[cur.parent]

    # -- lookups -----------------------------------------------------------
    @property
    def width(self) -> int:
        return len(self.aspects)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(a.key for a in self.aspects)

    def __getitem__(self, key: str) -> Aspect:
        return self._by_key[key]

    def __contains__(self, key: str) -> bool:
        return key in self._by_key

    def children(self, key: str) -> tuple[str, ...]:
        return tuple(self._children[key])

    def is_leaf(self, key: str) -> bool:
        return not self._children[key]

    @property
    def leaves(self) -> tuple[Aspect, ...]:
        return tuple(a for a in self.aspects if self.is_leaf(a.key))

    @property
    def parents(self) -> tuple[Aspect, ...]:
        return tuple(a for a in self.aspects if not self.is_leaf(a.key))

    def ancestors_or_self(self, key: str) -> tuple[str, ...]:
        out, cur = [key], self._by_key[key]
        while cur.parent is not None:
            out.append(cur.parent)
            cur = self._by_key[cur.parent]
        return tuple(out)

    def leaf_descendants(self, key: str) -> tuple[str, ...]:
        if self.is_leaf(key):
            return (key,)
        out: list[str] = []
        for c in self._children[key]:
            out.extend(self.leaf_descendants(c))
        return tuple(out)

    def rollup_matrix(self) -> list[list[int]]:
        """R[i][j] = 1 when leaf-slot i counts towards aspect j (itself or an ancestor)."""
        m = [[0] * self.width for _ in range(self.width)]
        for a in self.aspects:
            if self.is_leaf(a.key):
                for anc in self.ancestors_or_self(a.key):
                    m[a.idx][self._by_key[anc].idx] = 1
        return m

    # -- conversions ---------------------------------------------------------
    def rows(self) -> list[tuple]:
        return [(a.idx, a.key, a.label, a.parent) for a in self.aspects]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), TAXONOMY_SCHEMA)

    @classmethod
    def default(cls) -> "Taxonomy":
        return cls(DEFAULT_ASPECTS)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Taxonomy":
        """Collect a taxonomy table (aspect_idx, aspect, label, parent)."""
        rows = df.select("aspect_idx", "aspect", "label", "parent").limit(4 * MAX_ASPECTS + 1).collect()
        unique = sorted(set(tuple(r) for r in rows), key=lambda r: (r[0], r[1]))
        if len(rows) > 4 * MAX_ASPECTS or len(unique) > MAX_ASPECTS:
            raise ValueError(f"a taxonomy may hold at most {MAX_ASPECTS} aspects")
        return cls(unique)

    def __repr__(self) -> str:
        return f"Taxonomy({self.width} aspects, {len(self.leaves)} leaves)"


def aspect_taxonomy(spark: SparkSession, taxonomy: Taxonomy | None = None) -> DataFrame:
    """The taxonomy as a DataFrame, for lookups in either direction by join."""
    return (taxonomy or Taxonomy.default()).frame(spark)
