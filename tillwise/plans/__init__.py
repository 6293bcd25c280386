"""Jobs and reports that run against an input directory.

A *report* has the signature ``name(spark, input_dir)`` and returns a DataFrame. A *job* also takes
an ``output_dir``, publishes its tables under ``<output_dir>/<name>`` and returns its main result.
Without an ``output_dir``, a job writes to a new subdirectory of the cluster's shared directory.
"""
