"""aspectra: which aspects of a film reviewers talk about at each score band.

Film reviews land as raw text lines (``id,score,time,comment``).  The library
parses and validates them, bands them by score, matches every comment against
keyword dictionaries (one per leaf aspect of a two-level taxonomy), rolls the
leaf counts up to their parents and aggregates the counts per band, per score,
per day or per reviewer.  Everything is a lazy Spark DataFrame transformation;
only the small dictionaries and the 24-row taxonomy ever reach the driver.

Sub-packages:

* :mod:`aspectra.sources` - readers for landed review files, line tables,
  the typed review feed, dictionary files, the manifest and the taxonomy.
* :mod:`aspectra.functions` - column expressions (field splitting, score
  validation, banding, date parsing, text normalisation).
* :mod:`aspectra.operators` - DataFrame-to-DataFrame steps: validation,
  matching, scoring, totals, lexicon audits, analytics and models.
* :mod:`aspectra.plans` - whole jobs: the focus analysis, its report, ingest.
* :mod:`aspectra.streaming` - the same jobs over files as they land.
* :mod:`aspectra.jobs` - ready-made queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"
