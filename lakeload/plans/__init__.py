"""Jobs and queries built from the operators.

- ``specs``: the catalog of table loads and the two nightly jobs.
- ``loads``: turning specs into snapshots; job runs with schema checks and a summary.
- ``nightly``: each load and job as a function of (session, extracts folder), plus the lookup load.
- ``steps``: single load steps previewed over an extract.
- ``bridge``, ``addresses``, ``emails``, ``constituents``, ``prospects``: analytic and quality queries.
- ``households``, ``matching``: clusters of constituents and prospect-to-constituent matches.
- ``profiling``, ``mask_audits``, ``reconcile``: profiles, masking audits and post-load checks.
"""
