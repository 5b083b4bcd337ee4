"""earshot: account, sign-in, request and listening analytics on Spark.

The package turns the raw tables of a music web app (stored accounts, landed
sign-in callbacks, refresh responses, issued sessions, the API request log,
raw provider responses and the listening history) into the tables the app and
its operators need: the next version of the account table, per-login and
per-request outcomes, refreshed tokens, credential-free profiles, ranked and
paged top tracks, and listening statistics.

Layout:

- ``functions``: column expressions (JSON reading, bearer tokens, paging,
  time arithmetic) used by every job.
- ``sources``: table schemas and readers, and the versioned table store.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named queries, each a function of ``(spark, data_dir)``.
- ``streaming``: the Structured Streaming variants of the batch jobs.
"""

__version__ = "0.1.0"
