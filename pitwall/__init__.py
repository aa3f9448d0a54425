"""Event studies on Spark: how listed sponsors' share prices move around races.

The package turns landed API responses, a curated team-to-sponsor list and
daily price bars into a price-change mart (one row per team, race and sponsor
ticker) plus the lookups, rankings and data-quality checks that are served
from it.  Every step is a lazy DataFrame plan; nothing is collected to the
Spark driver.

Layout:

* ``sources``   -- reading and validating the landed inputs
* ``functions`` -- column expressions (business days, trading dates, changes)
* ``operators`` -- generic building blocks (latest row per key, window join,
  as-of sides, duplicate-key checks)
* ``plans``     -- the domain jobs: ingest, staging and mart models, reports,
  quality checks and warehouse loads
* ``streaming`` -- Structured Streaming jobs that keep bars and the mart current
"""

__version__ = "0.1.0"
