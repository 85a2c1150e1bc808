"""mentionlens: lexicon-driven mention analytics on Spark.

Finds what a large body of video metadata talks about: tags titles and
descriptions with terms from a configurable vocabulary, merges synonyms,
enriches each term with nutrient reference data and keeps a star schema
(food and channel dimensions, a mention fact, a ranked mart) current through
idempotent incremental loads.  Everything is a DataFrame job; the layout is

* ``functions``  - Column-level helpers (text matching, dates, keys)
* ``sources``    - reading and writing tables, landed search pages, calendar
* ``operators``  - DataFrame-to-DataFrame steps (ingest, staging, star, reports)
* ``plans``      - whole jobs over a folder of tables, taking ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming versions of the loads
"""

from mentionlens.session import build_session, scratch_root
from mentionlens.vocabulary import Vocabulary

__all__ = ["build_session", "scratch_root", "Vocabulary"]
