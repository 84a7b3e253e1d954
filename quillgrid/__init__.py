"""quillgrid: proximity, review and review-text analytics as Spark jobs.

Every public function maps DataFrames to DataFrames (or runs a job that
writes tables); nothing is collected to the driver.  The subpackages are:

* ``sources``   -- table readers, CSV people files, review CSV exchange.
* ``functions`` -- reusable Column expressions (validation, predicates, text patterns).
* ``operators`` -- building blocks: grid distance join, latest-version merge,
  graph traversal, heavy-hitter sketch, top-k.
* ``plans``     -- the analyses themselves (proximity, reviews, text, insights, jobs).
* ``streaming`` -- Structured Streaming versions of the incremental analyses.
"""

__version__ = "0.1.0"
