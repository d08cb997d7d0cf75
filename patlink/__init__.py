"""patlink: link patent assignees to M&A acquirors by company name, on Spark.

The library cleans company names, matches patent assignee names to acquiror
names strictly and fuzzily (an exact edit-distance similarity join), routes
doubtful pairs to human review, folds accepted pairs into an alias dictionary,
counts patents and inventors per acquiror and year, and fills company
identifiers from a registry.  Every step is a DataFrame-in, DataFrame-out
function, so Catalyst plans and Spark executes the whole flow on a cluster.
"""

__version__ = "0.1.0"
