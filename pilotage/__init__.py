"""Management-control analytics on Spark.

Validates source feeds against their contracts, cleans and reconciles a legacy ERP
export, builds a star schema with actual-versus-budget variances and allocations,
and serves KPIs, forecasts, drift checks, data tests and governed reads, all as
DataFrame functions.
"""

__version__ = "0.1.0"
