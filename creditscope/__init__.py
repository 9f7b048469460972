"""creditscope: cleaning, credit-risk analysis and customer segmentation on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions:

* ``creditscope.sources``   reading extracts with a declared schema, catalog loading,
                            versioned tables, backups and CSV export;
* ``creditscope.functions`` column expressions (yes/no flags, normalised keys, tiers,
                            bins, distribution tails);
* ``creditscope.operators`` profiling, duplicates, group-wise imputation, quantiles and
                            outliers, rates, distribution tables, rank tests, models;
* ``creditscope.plans``     the bank-marketing jobs built from the operators;
* ``creditscope.streaming`` the incremental forms of the audit, bin-rate and dedupe jobs.
"""

__version__ = "0.1.0"
