"""reviewsight: review-site analytics as Spark DataFrame jobs.

The package turns a raw review file (base64 texts, epoch-second dates), a
business listing, a friendship graph and two word lists (a sentiment lexicon
and stop words) into statistics, rankings and graph figures.  Every operator
takes and returns DataFrames and is built from Spark's own expressions, joins,
aggregates and windows, so the same code runs on a laptop or a cluster.

Subpackages:

* ``functions``  - column expressions shared by the operators (decoding,
  tokenising, timestamps).
* ``sources``    - typed table readers, delimited-file readers, word lists and
  file sinks.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - whole jobs and one runner per query taking a data folder.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
