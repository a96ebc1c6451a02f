"""Business pipelines composed from the operators.

Each pipeline is a pure function of DataFrames (plus ``as_of`` and the business
rules); the ``*_job`` functions beside them read the source tables of a
directory and run one pipeline end to end.
"""
