"""Battery-drain rule mining on Spark.

Turns mobile telemetry (raw samples, sample pairs, drain rates, exported
feature files) into drain rates, app usage counts and association rules that
say which device conditions go with high or low drain while an app runs.

Layout:

* ``sources``   - declared-schema readers and writers for the stored tables.
* ``functions`` - column expressions: number parsing, UTC days, feature specs.
* ``operators`` - DataFrame-to-DataFrame building blocks (cohorts, cuts,
  baskets, mining, pairing, rates, usage counts, request resolution).
* ``plans``     - end-to-end jobs that read tables and write results.
* ``streaming`` - Structured Streaming versions of the ingest and rate jobs.
"""

__version__ = "0.1.0"
