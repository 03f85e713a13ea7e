"""A Spark lakehouse for bioactivity measurements.

An activity is one measurement of a molecule against a target, in an assay, reported in a
document. Activities are ingested from a paginated web service and flow through three layers: Raw
(as fetched), Silver (typed and validated) and Gold (aggregated by assay and target).
"""

__version__ = "0.1.0"
