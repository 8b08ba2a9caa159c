"""leadlab: Spark jobs that prepare and analyse marketing-lead data.

The library turns a process engine's audit log (web-form submissions with
doubly encoded JSON payloads) into a pseudonymized lead table, rolls leads up
to campaigns with synthetic spend, builds a deliberately damaged training
dataset for analysts, and cleans and reports on the delivered lead file.

Every job is a plain function over DataFrames built from Spark SQL expressions,
so Catalyst plans it and it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
