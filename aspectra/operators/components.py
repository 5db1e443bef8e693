"""Connected components of a graph given as links between ids.

Every id starts with the smallest id among itself and its neighbours as its
label.  In each round an id takes the smallest label that a neighbour offers,
or the label of its own label (a jump that halves long chains), until a round
changes nothing.  Labels and links stay distributed; only the question
"did anything change?" reaches the driver.

Both sides of every join come from stored tables, so each has a shuffle of its
own and adaptive execution can split the links of a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.session import cut_lineage, discard, parts_of


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every linked id.

    ``links`` has the columns ``a`` and ``b`` of one comparable type; direction
    and repeats don't matter.  Links with a null end are ignored, and ids
    without a link to another id are not returned.
    """
    found = links.where("a <> b").select("a", "b")
    links = cut_lineage(found.union(found.select("b", "a")).distinct())
    parts = parts_of(links)  # there is a label for each id, and at least one link
    last = labels = cut_lineage(
        links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("nearest"))
        .select("id", F.least("id", "nearest").alias("component")), parts)
    while True:
        offers = (
            links.join(labels.select(F.col("id").alias("a"), "component"), "a")
            .groupBy(F.col("b").alias("id")).agg(F.min("component").alias("offer"))
        )
        jumps = labels.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        stepped = cut_lineage(
            labels.join(jumps, "component", "left").join(offers, "id", "left")
            .select("id", F.least("component", "jump", "offer").alias("component"),
                    (F.least("jump", "offer") < F.col("component")).alias("moved")), parts)
        done = stepped.where("moved").isEmpty()
        discard(last)
        last, labels = stepped, stepped.select("id", "component")
        if done:
            discard(links)
            return labels
