"""PySpark customer data pipelines for a hotel group.

``functions``  column expressions for text, emails, phone numbers, timestamps, JSON and file lines
``operators``  DataFrame-to-DataFrame transformations
``sources``    I/O: readers, writers and clients for external services
``plans``      batch jobs that connect operators to sources
``streaming``  Structured Streaming versions of the batch jobs
``queries``    predefined queries that run all of the above on a directory of input tables
"""

__version__ = "0.1.0"
