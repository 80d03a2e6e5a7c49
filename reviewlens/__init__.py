"""reviewlens: turn large tables of customer reviews into weak labels and complaint classifiers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
windows, joins and aggregates, so that Catalyst plans the whole job.  Operators never create
a session and never collect rows; jobs in :mod:`reviewlens.plans` read tables from a folder
and chain the operators.
"""

__version__ = "0.1.0"
