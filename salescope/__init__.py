"""salescope: Spark-native analytics for invoice-line sales exports.

Subpackages: ``sources`` (readers and file decoders), ``functions`` (column
expressions), ``operators`` (DataFrame-to-DataFrame analyses), ``plans``
(jobs over a data folder, publishing and writers) and ``streaming``
(continuous ingest).
"""
