"""PySpark jobs for retail pricing data.

Three families of jobs, all expressed as DataFrame plans:

* price-area documents: live versions of five location tables joined into one
  nested document per store, price area and attribute combination;
* price-change audit documents: compressed pipe-delimited feed files loaded
  incrementally (batch or Structured Streaming) into audit documents;
* change-ticket routing: exported tickets flattened to text, scored against the
  files of a job repository, and turned into column patch requests.
"""

__all__ = ["session"]
